SELECT seq, user_id, user_id IS NULL OR NOT regexp_full_match(user_id, 'u\p{Nd}+') AS fails FROM records
