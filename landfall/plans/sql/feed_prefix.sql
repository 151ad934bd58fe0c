-- Shared CTEs: the JSON Lines feed as records, their first copies, and the
-- derived values and verdict of every record.  Written for DuckDB with the
-- landing tables registered as views under their own names.
WITH lines AS (
    SELECT file_name, line_no, received_at, line
    FROM event_lines
    WHERE NOT regexp_full_match(line, '[\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}\p{Z}]*')
),
records AS (
    SELECT
        CAST(row_number() OVER (ORDER BY file_name, line_no) AS BIGINT) AS seq,
        file_name, line_no, received_at, line,
        json_extract_string(line, '$.event_id') AS event_id,
        json_extract_string(line, '$.user_id') AS user_id,
        json_extract_string(line, '$.event') AS event,
        json_extract_string(line, '$.amount') AS amount,
        json_extract_string(line, '$.ts') AS ts,
        coalesce(json_type(line, '$.ts') = 'VARCHAR', false) AS ts_is_string,
        list_filter(['event_id', 'user_id', 'event', 'amount', 'ts'], lambda k: list_contains(json_keys(line), k)) AS present_keys
    FROM lines
),
parsed AS (
    SELECT *,
        lower(regexp_replace(event, '^[\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS event_norm,
        regexp_replace(amount, '^[\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS amount_trim,
        ts_is_string AND regexp_full_match(ts,
            '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})'
            || '([T ]([0-9]{2}(:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,6})?)?)?|[0-9]{2}([0-9]{2}([0-9]{2}([.,][0-9]{1,6})?)?)?)'
            || '(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') AS ts_shaped
    FROM records
),
timed AS (
    SELECT *,
        replace(regexp_extract(ts, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})', 1), '-', '') AS d8,
        replace(regexp_extract(ts, '^[0-9-]+[T ]([0-9:]+)', 1), ':', '') AS t6,
        regexp_extract(ts, '^[0-9-]+[T ][0-9:]+[.,]([0-9]+)', 1) AS frac,
        regexp_extract(ts, '^[0-9-]+[T ][0-9:.,]+(Z|[+-][0-9:]+)$', 1) AS off_txt
    FROM parsed
),
clocked AS (
    SELECT *,
        CASE WHEN ts_shaped THEN try_strptime(
            substr(d8, 1, 4) || '-' || substr(d8, 5, 2) || '-' || substr(d8, 7, 2) || ' '
            || coalesce(nullif(substr(t6, 1, 2), ''), '00') || ':' || coalesce(nullif(substr(t6, 3, 2), ''), '00') || ':'
            || coalesce(nullif(substr(t6, 5, 2), ''), '00'), '%Y-%m-%d %H:%M:%S')
            + to_microseconds(CAST(coalesce(nullif(rpad(frac, 6, '0'), ''), '0') AS BIGINT)) END AS local_raw,
        CASE WHEN off_txt = '' THEN NULL
             WHEN off_txt = 'Z' THEN 0
             ELSE (CASE WHEN substr(off_txt, 1, 1) = '-' THEN -1 ELSE 1 END)
                  * (TRY_CAST(substr(replace(off_txt, ':', ''), 2, 2) AS INTEGER) * 60
                     + coalesce(TRY_CAST(nullif(substr(replace(off_txt, ':', ''), 4, 2), '') AS INTEGER), 0)) END AS off_min,
        off_txt <> '' AND off_txt <> 'Z' AND (TRY_CAST(substr(replace(off_txt, ':', ''), 2, 2) AS INTEGER) > 23
            OR coalesce(TRY_CAST(nullif(substr(replace(off_txt, ':', ''), 4, 2), '') AS INTEGER), 0) > 59) AS off_bad,
        nullif(rpad(frac, 6, '0'), '') AS frac6
    FROM timed
),
derived AS (
    SELECT *,
        CASE WHEN local_raw IS NOT NULL AND NOT off_bad THEN local_raw END AS ts_local,
        CASE WHEN regexp_full_match(amount_trim, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(amount_trim AS DOUBLE)
             WHEN regexp_full_match(lower(amount_trim), '[+-]?nan') THEN CAST('nan' AS DOUBLE)
             WHEN regexp_full_match(lower(amount_trim), '\+?inf(inity)?') THEN CAST('inf' AS DOUBLE)
             WHEN regexp_full_match(lower(amount_trim), '-inf(inity)?') THEN CAST('-inf' AS DOUBLE)
             ELSE 0.0 END AS amount_value
    FROM clocked
),
zoned AS (
    SELECT *,
        CASE WHEN ts_local IS NOT NULL AND off_min IS NOT NULL THEN ts_local - to_minutes(off_min) END AS utc_clock
    FROM derived
),
judged AS (
    SELECT *,
        CASE
            WHEN len(list_filter(['event_id', 'user_id', 'event', 'ts'], lambda k: NOT list_contains(present_keys, k))) > 0 THEN 'missing_keys'
            WHEN event_norm IS NULL OR event_norm = '' THEN 'event_empty'
            WHEN event_id IS NULL OR substr(event_id, 1, 1) <> 'e' THEN 'event_id_prefix'
            WHEN NOT regexp_full_match(event_id, 'e[\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}\p{Z}]*[+-]?\p{Nd}+(_\p{Nd}+)*[\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}\p{Z}]*') THEN 'event_id_number'
            WHEN event_norm NOT IN ('view', 'purchase', 'refund') THEN 'event_not_allowed'
            WHEN event_norm = 'purchase' AND amount_value <= 0 THEN 'purchase_amount'
            WHEN event_norm = 'view' AND (amount_value <> 0 OR isnan(amount_value)) THEN 'view_amount'
            WHEN event_norm = 'refund' AND NOT isnan(amount_value) AND amount_value >= 0 THEN 'refund_amount'
            WHEN user_id IS NULL OR NOT regexp_full_match(user_id, 'u\p{Nd}+') THEN 'user_id_format'
            WHEN ts_local IS NULL THEN 'ts_format'
            WHEN off_min IS NULL THEN 'ts_no_offset'
        END AS error_code
    FROM zoned
),
verdicts AS (
    SELECT *, error_code IS NULL AS ok,
        utc_clock + INTERVAL 7 HOUR AS bkk_clock
    FROM judged
),
first_copies AS (
    SELECT * FROM verdicts
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
),
valid_first AS (
    SELECT *,
        strftime(utc_clock, '%Y-%m-%dT%H:%M:%S')
            || CASE WHEN frac6 IS NOT NULL AND frac6 <> '000000' THEN '.' || frac6 ELSE '' END || '+00:00' AS event_dt_utc,
        strftime(bkk_clock, '%Y-%m-%d') AS event_date,
        strftime(bkk_clock, '%H') AS event_hour
    FROM first_copies WHERE ok
)
