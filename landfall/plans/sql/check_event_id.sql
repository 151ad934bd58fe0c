SELECT seq, event_id,
       CASE WHEN event_id IS NULL OR substr(event_id, 1, 1) <> 'e' THEN 'event_id_prefix'
            WHEN NOT regexp_full_match(event_id, 'e[\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}\p{Z}]*[+-]?\p{Nd}+(_\p{Nd}+)*[\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}\p{Z}]*') THEN 'event_id_number'
       END AS error_code
FROM records
