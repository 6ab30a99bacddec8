SELECT * FROM (
    SELECT 'capacity' AS rule, event_id, NULL::BIGINT AS person_id,
           count(a.person_id) - capacity AS excess
    FROM live_event
    JOIN venue USING (venue_id)
    LEFT JOIN attendance a USING (event_id)
    GROUP BY event_id, capacity
    UNION ALL
    SELECT 'double_booking', event_id, person_id,
           count(*) OVER (PARTITION BY person_id, event_date, event_time) - 1
    FROM booking
    JOIN live_event USING (event_id)
    UNION ALL
    SELECT 'future_rating', event_id, person_id, event_date - DATE '2026-06-30'
    FROM attendance
    JOIN live_event USING (event_id)
    WHERE rating IS NOT NULL
)
WHERE excess > 0
