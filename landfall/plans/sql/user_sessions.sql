, spaced AS (
    SELECT *, coalesce(utc_clock - lag(utc_clock) OVER w <= INTERVAL 30 MINUTE, false) AS goes_on
    FROM valid_first WINDOW w AS (PARTITION BY user_id ORDER BY utc_clock)
),
visits AS (
    SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY user_id ORDER BY utc_clock, goes_on ROWS UNBOUNDED PRECEDING) AS visit FROM spaced
)
SELECT user_id, min(utc_clock) AS session_start, max(utc_clock) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_norm = 'view') AS views, count(*) FILTER (WHERE event_norm = 'purchase') AS purchases,
       coalesce(sum(amount_value) FILTER (WHERE event_norm = 'purchase'), 0) AS purchase_total
FROM visits GROUP BY user_id, visit
