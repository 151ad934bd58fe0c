SELECT seq, file_name, line_no, event_id, user_id, event, amount, ts FROM records ORDER BY seq LIMIT 3
