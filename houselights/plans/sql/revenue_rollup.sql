WITH tickets AS (
    SELECT lower(city) AS city, lower(activity_type) AS activity_type,
           date_trunc('month', event_date)::DATE AS event_month,
           event_id, person_id, rating, ticket_price
    FROM live_event
    JOIN venue USING (venue_id)
    JOIN activity USING (activity_id)
    LEFT JOIN attendance USING (event_id)
)
SELECT (3 - grouping(city) - grouping(activity_type) - grouping(event_month))::INTEGER AS depth,
       city, activity_type, event_month,
       count(DISTINCT event_id) AS n_events,
       count(person_id) AS attendees,
       sum(if(person_id IS NULL, 0, ticket_price))::DECIMAL(20, 2) AS revenue,
       ((200 * sum(rating) + count(rating)) // (2 * count(rating)))::DOUBLE / 100 AS avg_rating
FROM tickets
GROUP BY ROLLUP (city, activity_type, event_month)
HAVING n_events > 0
