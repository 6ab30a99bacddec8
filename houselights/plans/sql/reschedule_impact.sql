WITH moved AS (
    SELECT event_id, e.venue_id, coalesce(new_date, e.event_date) AS event_date,
           coalesce(new_time, e.event_time) AS event_time
    FROM change_feed
    JOIN live_event e USING (event_id)
    WHERE kind = 'reschedule_event'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq DESC) = 1
),
rivals AS (
    SELECT m.event_id, other.event_id AS rival_id, other.venue_id = m.venue_id AS same_venue
    FROM moved m
    JOIN live_event other USING (event_date, event_time)
    WHERE other.event_id <> m.event_id
)
SELECT event_id, event_date, event_time,
       event_id IN (SELECT event_id FROM rivals WHERE same_venue) AS slot_taken,
       (SELECT count(DISTINCT own.person_id)
        FROM rivals r
        JOIN booking own ON own.event_id = r.event_id
        JOIN booking other ON other.event_id = r.rival_id AND other.person_id = own.person_id
        WHERE r.event_id = m.event_id) AS clashing_artists,
       (SELECT count(*) FROM attendance a WHERE a.event_id = m.event_id) AS attendees,
       (SELECT count(rating) FROM attendance a
        WHERE a.event_id = m.event_id AND m.event_date > DATE '2026-06-30') AS early_ratings
FROM moved m
