SELECT seq, ts, event_dt_utc FROM valid_first
