WITH diary AS (
    SELECT DISTINCT person_id, event_date, event_time FROM booking JOIN live_event USING (event_id)
),
screened AS (
    SELECT seq, f.event_id, f.person_id, e.event_date, e.event_time, CASE
        WHEN f.person_id IS NULL OR f.event_id IS NULL THEN 'not_null'
        WHEN f.fee <= 0 THEN 'check'
        WHEN a.person_id IS NULL OR e.event_id IS NULL THEN 'foreign_key'
        WHEN b.person_id IS NOT NULL THEN 'primary_key'
        WHEN d.person_id IS NOT NULL THEN 'double_booking'
    END AS fault
    FROM (SELECT DISTINCT * FROM booking_feed) f
    LEFT JOIN artist a ON a.person_id = f.person_id
    LEFT JOIN live_event e ON e.event_id = f.event_id
    LEFT JOIN booking b ON b.person_id = f.person_id AND b.event_id = f.event_id
    LEFT JOIN diary d
        ON d.person_id = f.person_id AND d.event_date = e.event_date AND d.event_time = e.event_time
),
judged AS (
    SELECT seq, event_id, person_id, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN seq = first(seq) OVER rivals THEN NULL
        WHEN event_id = first(event_id) OVER rivals THEN 'primary_key'
        ELSE 'double_booking'
    END AS rule
    FROM screened
    WINDOW rivals AS (PARTITION BY fault, person_id, event_date, event_time ORDER BY seq)
)
SELECT seq, event_id, person_id, rule IS NULL AS accepted, rule FROM judged
