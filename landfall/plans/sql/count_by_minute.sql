SELECT strftime(ts_local, '%Y-%m-%d') AS local_date, strftime(ts_local, '%H') AS local_hour,
       strftime(ts_local, '%H:%M') AS local_minute, CAST(count(*) AS BIGINT) AS records
FROM derived GROUP BY 1, 2, 3
