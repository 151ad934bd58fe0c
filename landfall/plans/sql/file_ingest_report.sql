SELECT l.file_name, l.received_at, l.lines, l.blank_lines, l.lines - l.blank_lines AS records,
       CAST(coalesce(f.first_copies, 0) AS BIGINT) AS first_copies,
       CAST(coalesce(f.valid, 0) AS BIGINT) AS valid, CAST(coalesce(f.invalid, 0) AS BIGINT) AS invalid
FROM (SELECT file_name, min(received_at) AS received_at, CAST(count(*) AS BIGINT) AS lines,
             CAST(count(*) FILTER (WHERE regexp_full_match(line, '[\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}\p{Z}]*')) AS BIGINT) AS blank_lines
      FROM event_lines GROUP BY file_name) l
LEFT JOIN (SELECT file_name, count(*) AS first_copies, count(*) FILTER (WHERE ok) AS valid,
                  count(*) FILTER (WHERE NOT ok) AS invalid FROM first_copies GROUP BY file_name) f
ON l.file_name = f.file_name
