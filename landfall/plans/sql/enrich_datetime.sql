SELECT seq, event_id, user_id, event, amount, ts, event_dt_utc, event_date, event_hour FROM valid_first
