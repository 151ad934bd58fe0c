SELECT user_id, sum(amount_value) AS amount_total FROM derived GROUP BY user_id
