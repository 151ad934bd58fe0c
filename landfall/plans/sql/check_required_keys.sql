SELECT seq, list_filter(['event_id', 'user_id', 'event', 'ts'], lambda k: NOT list_contains(present_keys, k)) AS missing,
       len(list_filter(['event_id', 'user_id', 'event', 'ts'], lambda k: NOT list_contains(present_keys, k))) > 0 AS fails
FROM records
