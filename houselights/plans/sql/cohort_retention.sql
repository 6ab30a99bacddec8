WITH visits AS (
    SELECT person_id, event_date,
           date_trunc('month', min(event_date) OVER (PARTITION BY person_id))::DATE AS cohort_month
    FROM attendance
    JOIN live_event USING (event_id)
    WHERE event_date <= DATE '2026-06-30'
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT person_id) AS cohort_size FROM visits GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, event_date)::INTEGER AS months_later,
       count(DISTINCT person_id) AS active_people, cohort_size,
       active_people / cohort_size AS retention
FROM visits
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
