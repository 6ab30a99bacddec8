WITH seats AS (
    SELECT event_id, greatest(capacity - count(person_id), 0) AS free_seats
    FROM live_event
    JOIN venue USING (venue_id)
    LEFT JOIN attendance USING (event_id)
    GROUP BY event_id, capacity
),
judged AS (
    SELECT seq, person_id, event_id,
           CASE WHEN row_number() OVER (PARTITION BY event_id ORDER BY seq) > free_seats
                THEN 'capacity' END AS rule
    FROM (SELECT DISTINCT * FROM attendance_feed)
    LEFT JOIN seats USING (event_id)
)
SELECT seq, person_id, event_id, rule IS NULL AS accepted, rule FROM judged
