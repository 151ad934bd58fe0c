SELECT seq, event_id, user_id, event, amount, ts FROM records
QUALIFY count(*) OVER (PARTITION BY event_id) >= 2
