SELECT CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE event = 'purchase') AS BIGINT) AS exact_purchases,
       CAST(count(*) FILTER (WHERE event_norm = 'purchase') AS BIGINT) AS normalized_purchases
FROM derived
