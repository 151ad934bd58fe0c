SELECT user_id, sum(amount_value) AS purchase_total FROM first_copies WHERE ok AND event = 'purchase' GROUP BY user_id
