, days AS (
    SELECT user_id, event_date FROM (SELECT * FROM processed_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at) = 1)
    UNION
    SELECT user_id, event_date FROM valid_first WHERE event_id NOT IN (SELECT event_id FROM processed_events)
),
cohorts AS (SELECT user_id, min(event_date) AS cohort_date FROM days GROUP BY 1),
sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM cohorts GROUP BY 1)
SELECT cohort_date, CAST(date_diff('day', CAST(cohort_date AS DATE), CAST(event_date AS DATE)) AS INTEGER) AS day,
       count(*) AS active_users, any_value(cohort_users) AS cohort_users
FROM days JOIN cohorts USING (user_id) JOIN sizes USING (cohort_date) GROUP BY 1, 2
