SELECT event_id, count(*) AS attendees,
       ((200 * sum(rating) + count(rating)) // (2 * count(rating)))::DOUBLE / 100 AS avg_rating,
       CASE WHEN capacity > 0 THEN
           ((20000 * attendees + capacity) // (2::BIGINT * capacity))::DOUBLE / 100
       END AS occupancy_pct,
       sum(ticket_price)::DECIMAL(20, 2) AS revenue
FROM attendance
JOIN live_event USING (event_id)
JOIN venue USING (venue_id)
JOIN activity USING (activity_id)
GROUP BY event_id, capacity
