SELECT seq, event_id, amount FROM records WHERE event = 'purchase'
