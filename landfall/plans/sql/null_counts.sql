SELECT column_name, nulls FROM (
    SELECT
        CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT) AS event_id,
        CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS user_id,
        CAST(count(*) FILTER (WHERE event_norm IS NULL) AS BIGINT) AS event,
        CAST(0 AS BIGINT) AS amount,
        CAST(count(*) FILTER (WHERE ts_local IS NULL) AS BIGINT) AS ts,
        CAST(count(*) FILTER (WHERE ts_local IS NULL) AS BIGINT) AS event_date,
        CAST(count(*) FILTER (WHERE ts_local IS NULL) AS BIGINT) AS event_hour
    FROM derived
) UNPIVOT (nulls FOR column_name IN (event_id, user_id, event, amount, ts, event_date, event_hour))
