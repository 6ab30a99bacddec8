WITH pairings AS (
    SELECT event_id, event_name, fee, if(a.person_id IS NULL, 0, ticket_price) AS takings
    FROM booking
    JOIN live_event USING (event_id)
    LEFT JOIN attendance a USING (event_id)
)
SELECT event_name, sum(fee)::DECIMAL(28, 2) AS artist_cost, sum(takings)::DECIMAL(28, 2) AS revenue
FROM pairings
GROUP BY event_id, event_name
HAVING artist_cost > revenue
