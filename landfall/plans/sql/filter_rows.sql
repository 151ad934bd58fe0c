SELECT seq, event_id, user_id, event, amount, ts FROM derived WHERE amount_value > 100 AND NOT isnan(amount_value)
