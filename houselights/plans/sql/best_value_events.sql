WITH fractions AS (
    SELECT event_name, 100 * sum(rating) AS points,
           nullif(count(rating) * (ticket_price * 100)::HUGEINT, 0) AS outlay
    FROM live_event
    JOIN attendance USING (event_id)
    GROUP BY event_id, event_name, ticket_price
    HAVING count(rating) > 0
)
SELECT event_name,
       ((2000 * points + abs(outlay)) // (2 * outlay))::DOUBLE / 1000 AS value_ratio
FROM fractions
QUALIFY dense_rank() OVER (ORDER BY points * (1::HUGEINT << 84) // outlay DESC NULLS LAST) <= 3
