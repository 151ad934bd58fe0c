SELECT seq, file_name, line_no, event_id, user_id, event, amount, ts, present_keys FROM records
