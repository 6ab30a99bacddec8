SELECT event_date, count(*) AS n_events
FROM live_event
GROUP BY event_date
QUALIFY n_events = max(n_events) OVER ()
