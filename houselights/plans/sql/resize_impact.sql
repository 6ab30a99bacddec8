WITH resized AS (
    SELECT venue_id, capacity AS old_capacity, arg_max(new_capacity, seq) AS new_capacity
    FROM change_feed c
    JOIN venue USING (venue_id)
    WHERE kind = 'resize_venue' AND c.new_capacity > 0
    GROUP BY venue_id, capacity
),
coming AS (
    SELECT event_id, venue_id, count(person_id) AS attendees
    FROM live_event
    LEFT JOIN attendance USING (event_id)
    WHERE event_date > DATE '2026-06-30'
    GROUP BY event_id, venue_id
)
SELECT venue_id, old_capacity, new_capacity, count(event_id) AS coming_events,
       count(*) FILTER (attendees > new_capacity) AS overfull_events,
       sum(greatest(attendees - new_capacity, 0))::BIGINT AS seats_short
FROM resized
LEFT JOIN coming USING (venue_id)
GROUP BY ALL
