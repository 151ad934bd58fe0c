SELECT seq, event_id, user_id, event, amount, ts FROM records WHERE event = 'purchase'
