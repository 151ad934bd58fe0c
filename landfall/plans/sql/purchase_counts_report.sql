SELECT (SELECT CAST(count(*) AS BIGINT) FROM records) AS total_records,
       (SELECT CAST(count(*) AS BIGINT) FROM first_copies) AS after_dedupe,
       (SELECT coalesce(sum(amount_value) FILTER (WHERE event = 'purchase'), 0.0) FROM first_copies) AS purchase_total
