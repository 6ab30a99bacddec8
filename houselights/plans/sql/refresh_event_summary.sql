WITH seats AS (
    SELECT event_id, greatest(capacity - count(person_id), 0) AS free_seats
    FROM live_event
    JOIN venue USING (venue_id)
    LEFT JOIN attendance USING (event_id)
    GROUP BY event_id, capacity
),
first_tries AS (
    SELECT seq, event_id, rating
    FROM attendance_feed
    JOIN live_event USING (event_id)
    SEMI JOIN person USING (person_id)
    ANTI JOIN attendance USING (person_id, event_id)
    WHERE rating IS NULL OR (rating BETWEEN 0 AND 5 AND event_date <= DATE '2026-06-30')
    QUALIFY row_number() OVER (PARTITION BY person_id, event_id ORDER BY seq) = 1
),
tickets AS (
    SELECT event_id, rating, 0 AS is_new FROM attendance
    UNION ALL
    SELECT event_id, rating, 1
    FROM first_tries
    JOIN seats USING (event_id)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) <= free_seats
)
SELECT event_id, count(*) FILTER (is_new = 1) AS added, count(is_new) AS attendees,
       ((200 * sum(rating) + count(rating)) // (2 * count(rating)))::DOUBLE / 100 AS avg_rating,
       (attendees * ticket_price)::DECIMAL(20, 2) AS revenue
FROM live_event
SEMI JOIN venue USING (venue_id)
SEMI JOIN activity USING (activity_id)
LEFT JOIN tickets USING (event_id)
GROUP BY event_id, ticket_price
