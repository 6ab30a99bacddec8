WITH calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
               AS event_date
    FROM live_event
)
SELECT event_date, count(DISTINCT event_id) AS n_events, count(person_id) AS attendees,
       sum(if(person_id IS NULL, 0, ticket_price))::DECIMAL(20, 2) AS revenue,
       (sum(attendees) OVER (ORDER BY event_date ROWS 6 PRECEDING))::BIGINT AS attendees_7d,
       (sum(revenue) OVER (ORDER BY event_date))::DECIMAL(20, 2) AS revenue_to_date
FROM calendar
LEFT JOIN live_event USING (event_date)
LEFT JOIN attendance USING (event_id)
GROUP BY event_date
