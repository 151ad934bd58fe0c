SELECT seq, event_id, user_id, event, amount, ts FROM derived WHERE event_norm = 'purchase'
