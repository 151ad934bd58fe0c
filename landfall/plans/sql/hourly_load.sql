SELECT event_date AS date, event_hour AS hour, CAST(count(*) AS BIGINT) AS rows FROM valid_first GROUP BY 1, 2
