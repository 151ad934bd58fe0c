SELECT 'refund' AS event, coalesce(sum(amount_value) FILTER (WHERE event = 'refund'), 0.0) AS amount_total,
       CAST(count(*) FILTER (WHERE event = 'refund') AS BIGINT) AS records
FROM first_copies
