SELECT coalesce(CASE WHEN ts_is_string AND length(ts) >= 10 AND regexp_full_match(substr(ts, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN strftime(try_strptime(substr(ts, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') END, 'unknown') AS date,
       error_code, CAST(count(*) AS BIGINT) AS rejects
FROM first_copies WHERE NOT ok GROUP BY 1, 2
