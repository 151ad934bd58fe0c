SELECT coalesce(nullif(regexp_extract(file_name, '/[0-9]{4}-([A-Za-z0-9]+)-[^/]*$', 1), ''), 'unknown') AS producer,
       coalesce(error_code, 'valid') AS outcome, CAST(count(*) AS BIGINT) AS records
FROM first_copies GROUP BY 1, 2
