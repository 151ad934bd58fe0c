SELECT user_id, event_date, CAST(count(*) AS BIGINT) AS purchase_count, sum(amount_value) AS purchase_total
FROM valid_first WHERE event_norm = 'purchase' GROUP BY user_id, event_date
