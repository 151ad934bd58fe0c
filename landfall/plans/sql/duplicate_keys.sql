SELECT event_id, CAST(count(*) AS BIGINT) AS copies FROM records GROUP BY event_id HAVING count(*) >= 2
