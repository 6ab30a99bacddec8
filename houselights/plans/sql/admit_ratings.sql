SELECT DISTINCT seq, person_id, event_id, rating,
       (rating IS NOT NULL AND event_date > DATE '2026-06-30') IS NOT TRUE AS accepted,
       CASE WHEN NOT accepted THEN 'future_rating' END AS rule
FROM attendance_feed
LEFT JOIN live_event USING (event_id)
