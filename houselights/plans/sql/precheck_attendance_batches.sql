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
judged AS (
    SELECT batch_id, seq, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN seq > min(seq) OVER (PARTITION BY batch_id, event_id, person_id) THEN 'primary_key'
        WHEN row_number() OVER (PARTITION BY batch_id, event_id ORDER BY seq) > free_seats
            THEN 'capacity'
    END AS broken
    FROM screened
    LEFT JOIN seats USING (event_id)
)
SELECT batch_id, count(*) AS n_rows, count(broken) = 0 AS would_commit,
       min(seq) FILTER (broken IS NOT NULL) AS failed_seq,
       arg_min(broken, seq) FILTER (broken IS NOT NULL) AS rule
FROM judged
GROUP BY batch_id
