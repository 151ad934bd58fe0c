SELECT seq, event_id, user_id, event, amount, ts, present_keys FROM first_copies
