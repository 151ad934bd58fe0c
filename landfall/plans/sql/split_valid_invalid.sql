SELECT seq, event_id, CASE WHEN ok THEN 'valid' ELSE 'invalid' END AS side FROM verdicts
