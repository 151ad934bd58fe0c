SELECT seq, amount, CASE WHEN isnan(amount_value) THEN 0.0 ELSE amount_value END AS amount_value FROM derived
