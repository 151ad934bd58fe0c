SELECT coalesce(sum(amount_value), 0.0) AS total_amount,
       coalesce(sum(amount_value) FILTER (WHERE event_norm = 'purchase'), 0.0) AS purchase_amount
FROM derived
