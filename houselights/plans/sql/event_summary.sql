SELECT event_id, event_name, venue_name, activity_name, event_date, ticket_price,
       count(DISTINCT person_id) AS attendees,
       ((200 * sum(rating) + count(rating)) // (2 * count(rating)))::DOUBLE / 100 AS avg_rating,
       (count(DISTINCT person_id) * ticket_price)::DECIMAL(20, 2) AS revenue
FROM live_event
JOIN venue USING (venue_id)
JOIN activity USING (activity_id)
LEFT JOIN attendance USING (event_id)
GROUP BY event_id, event_name, venue_name, activity_name, event_date, ticket_price
