WITH moves AS (
    SELECT seq, event_id, new_venue_id
    FROM change_feed
    WHERE kind = 'move_event' AND event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq DESC) = 1
),
screened AS (
    SELECT m.*, e.venue_id AS old_venue_id, e.event_date, e.event_time, CASE
        WHEN e.event_id IS NULL THEN 'not_found'
        WHEN new_venue_id IS NOT NULL AND v.venue_id IS NULL THEN 'foreign_key'
        WHEN new_venue_id <> e.venue_id
            AND capacity < (SELECT count(*) FROM attendance a WHERE a.event_id = m.event_id)
            THEN 'capacity'
        WHEN EXISTS (
            FROM live_event other
            WHERE other.event_id <> m.event_id
              AND other.venue_id = m.new_venue_id
              AND other.event_date = e.event_date
              AND other.event_time = e.event_time
        ) THEN 'unique'
    END AS fault
    FROM moves m
    LEFT JOIN live_event e ON e.event_id = m.event_id
    LEFT JOIN venue v ON v.venue_id = m.new_venue_id
),
judged AS (
    SELECT *, CASE
        WHEN fault IS NOT NULL OR new_venue_id IS NULL THEN fault
        WHEN seq > min(seq) OVER (PARTITION BY fault, new_venue_id, event_date, event_time)
            THEN 'unique'
    END AS rule
    FROM screened
)
SELECT event_id, seq, rule IS NULL AS accepted, rule,
       if(accepted, new_venue_id, old_venue_id) AS venue_id
FROM judged
