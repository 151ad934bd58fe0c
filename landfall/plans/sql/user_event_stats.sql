SELECT user_id, CAST(count(event_id) AS BIGINT) AS purchase_count, coalesce(sum(amount_value), 0.0) AS purchase_total
FROM (SELECT * FROM derived WHERE event_norm = 'purchase'
      QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1)
WHERE user_id IS NOT NULL
GROUP BY user_id ORDER BY user_id
