SELECT b.total_before, a.total_after, b.total_before - a.total_after AS difference
FROM (SELECT coalesce(sum(CASE WHEN event = 'purchase' THEN amount_value END), 0.0) AS total_before FROM verdicts) b,
     (SELECT coalesce(sum(CASE WHEN event = 'purchase' THEN amount_value END), 0.0) AS total_after FROM first_copies) a
