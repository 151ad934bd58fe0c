SELECT date, line, CAST(count(*) AS BIGINT) AS copies FROM quarantine_lines GROUP BY date, line
