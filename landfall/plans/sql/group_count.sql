SELECT event, CAST(count(*) AS BIGINT) AS records FROM records GROUP BY event
