SELECT event_date, event_hour, event_norm AS event, CAST(count(*) AS BIGINT) AS events, sum(amount_value) AS amount_total
FROM valid_first GROUP BY 1, 2, 3
