SELECT event_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT struct_pack(u := user_id, e := event, a := amount, t := ts)) AS BIGINT) AS variants,
       count(DISTINCT struct_pack(u := user_id, e := event, a := amount, t := ts)) > 1 AS conflicting,
       arg_min(file_name, seq) AS kept_file, arg_min(line_no, seq) AS kept_line
FROM records WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2
