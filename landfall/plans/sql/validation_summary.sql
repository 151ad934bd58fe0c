SELECT coalesce(error_code, 'valid') AS outcome, CAST(count(*) AS BIGINT) AS records FROM first_copies GROUP BY 1
