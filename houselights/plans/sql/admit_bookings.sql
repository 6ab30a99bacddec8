WITH diary AS (
    SELECT seq, person_id, event_date, event_time
    FROM (FROM booking UNION ALL BY NAME FROM booking_feed)
    JOIN live_event USING (event_id)
),
judged AS (
    SELECT DISTINCT f.seq, event_id, f.person_id, NOT EXISTS (
        FROM diary d
        WHERE d.person_id = f.person_id
          AND d.event_date = e.event_date
          AND d.event_time = e.event_time
          AND (d.seq IS NULL OR d.seq < f.seq)
    ) AS accepted
    FROM booking_feed f
    LEFT JOIN live_event e USING (event_id)
)
SELECT *, CASE WHEN NOT accepted THEN 'double_booking' END AS rule FROM judged
