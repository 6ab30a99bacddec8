WITH past AS (
    SELECT event_id, venue_id, event_date, count(person_id) AS tickets,
           event_date - lag(event_date) OVER (PARTITION BY venue_id ORDER BY event_date) AS gap
    FROM live_event
    LEFT JOIN attendance USING (event_id)
    WHERE event_date <= DATE '2026-06-30'
    GROUP BY event_id, venue_id, event_date
)
SELECT venue_id, count(event_id) AS n_events, count(DISTINCT event_date) AS days_used,
       coalesce(sum(tickets), 0)::BIGINT AS attendees,
       count(*) FILTER (tickets >= capacity) AS sold_out_events,
       CASE WHEN n_events * capacity > 0 THEN
           ((20000 * attendees + n_events * capacity) // (2 * n_events * capacity))::DOUBLE / 100
       END AS occupancy_pct,
       nullif(max(gap), 0)::INTEGER AS longest_gap_days
FROM venue
LEFT JOIN past USING (venue_id)
GROUP BY venue_id, capacity
