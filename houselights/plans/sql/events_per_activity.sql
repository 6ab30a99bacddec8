SELECT activity_id, activity_name, count(event_id) AS n_events
FROM activity
LEFT JOIN live_event USING (activity_id)
GROUP BY activity_id, activity_name
