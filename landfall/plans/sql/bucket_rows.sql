SELECT event_date, event_hour, CAST(count(*) AS BIGINT) AS records, list(event_id ORDER BY seq) AS event_ids
FROM valid_first GROUP BY event_date, event_hour
