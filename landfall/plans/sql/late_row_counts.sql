SELECT event_date, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE CAST(received_at AS TIMESTAMP) - utc_clock > INTERVAL 1 HOUR) AS BIGINT) AS late_1h,
       CAST(count(*) FILTER (WHERE CAST(received_at AS TIMESTAMP) - utc_clock > INTERVAL 24 HOUR) AS BIGINT) AS late_1d,
       CAST(count(*) FILTER (WHERE CAST(received_at AS TIMESTAMP) - utc_clock > INTERVAL 168 HOUR) AS BIGINT) AS late_7d
FROM valid_first GROUP BY event_date
