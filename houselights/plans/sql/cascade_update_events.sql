WITH event_ids AS (
    SELECT event_id, new_event_id
    FROM (
        FROM change_feed
        WHERE kind = 'rekey_event'
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq DESC) = 1
    )
    SEMI JOIN live_event USING (event_id)
    WHERE new_event_id IS NOT NULL AND new_event_id NOT IN (SELECT event_id FROM live_event)
    QUALIFY row_number() OVER (PARTITION BY new_event_id ORDER BY seq) = 1
),
venue_ids AS (
    SELECT venue_id, new_venue_id
    FROM (
        FROM change_feed
        WHERE kind = 'rekey_venue'
        QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY seq DESC) = 1
    )
    SEMI JOIN venue USING (venue_id)
    WHERE new_venue_id IS NOT NULL AND new_venue_id NOT IN (SELECT venue_id FROM venue)
    QUALIFY row_number() OVER (PARTITION BY new_venue_id ORDER BY seq) = 1
),
activity_ids AS (
    SELECT activity_id, new_activity_id
    FROM (
        FROM change_feed
        WHERE kind = 'rekey_activity'
        QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY seq DESC) = 1
    )
    SEMI JOIN activity USING (activity_id)
    WHERE new_activity_id IS NOT NULL AND new_activity_id NOT IN (SELECT activity_id FROM activity)
    QUALIFY row_number() OVER (PARTITION BY new_activity_id ORDER BY seq) = 1
)
SELECT e.event_id AS old_event_id,
       coalesce(new_event_id, e.event_id) AS event_id,
       coalesce(new_venue_id, e.venue_id) AS venue_id,
       coalesce(new_activity_id, e.activity_id) AS activity_id,
       (SELECT count(*) FROM booking b WHERE b.event_id = e.event_id) AS n_bookings,
       (SELECT count(*) FROM attendance a WHERE a.event_id = e.event_id) AS n_attendance
FROM live_event e
LEFT JOIN event_ids USING (event_id)
LEFT JOIN venue_ids USING (venue_id)
LEFT JOIN activity_ids USING (activity_id)
