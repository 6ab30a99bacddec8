WITH screened AS (
    SELECT seq, batch_id, f.person_id, f.event_id, CASE
        WHEN f.person_id IS NULL OR f.event_id IS NULL THEN 'not_null'
        WHEN f.rating NOT BETWEEN 0 AND 5 THEN 'check'
        WHEN p.person_id IS NULL OR e.event_id IS NULL THEN 'foreign_key'
        WHEN f.rating IS NOT NULL AND event_date > DATE '2026-06-30' THEN 'future_rating'
        WHEN a.person_id IS NOT NULL THEN 'primary_key'
    END AS fault
    FROM (SELECT DISTINCT * FROM attendance_feed) f
    LEFT JOIN person p ON p.person_id = f.person_id
    LEFT JOIN live_event e ON e.event_id = f.event_id
    LEFT JOIN attendance a ON a.person_id = f.person_id AND a.event_id = f.event_id
),
seats AS (
    SELECT event_id, greatest(capacity - count(person_id), 0) AS free_seats
    FROM live_event
    JOIN venue USING (venue_id)
    LEFT JOIN attendance USING (event_id)
    GROUP BY event_id, capacity
),
queue AS (
    SELECT event_id, person_id, min(seq) AS first_seq, count(*) AS n_tries,
           row_number() OVER (PARTITION BY event_id ORDER BY first_seq) - free_seats AS place
    FROM screened
    LEFT JOIN seats USING (event_id)
    WHERE fault IS NULL
    GROUP BY event_id, person_id, free_seats
),
judged AS (
    SELECT seq, person_id, event_id, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN place > 0 THEN 'capacity'
        WHEN seq > first_seq THEN 'primary_key'
    END AS rule
    FROM screened
    LEFT JOIN queue USING (event_id, person_id)
)
SELECT seq, person_id, event_id, rule IS NULL AS accepted, rule FROM judged
