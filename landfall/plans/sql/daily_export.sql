SELECT coalesce(strftime(ts_local, '%Y-%m-%d'), 'unknown') AS date, CAST(count(*) AS BIGINT) AS rows FROM first_copies GROUP BY 1
