SELECT event_id, event_name, count(person_id) AS attendees, capacity,
       ((20000 * attendees + capacity) // (2::BIGINT * capacity))::DOUBLE / 100 AS occupancy_pct
FROM live_event
JOIN venue USING (venue_id)
LEFT JOIN attendance USING (event_id)
WHERE capacity > 0
GROUP BY event_id, event_name, capacity
HAVING occupancy_pct >= 20
