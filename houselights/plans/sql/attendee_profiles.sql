WITH visits AS (
    SELECT person_id, event_date, ticket_price, rating, lower(activity_type) AS kind
    FROM attendance
    JOIN live_event USING (event_id)
    LEFT JOIN activity USING (activity_id)
    WHERE event_date <= DATE '2026-06-30'
),
favourites AS (
    SELECT person_id, kind AS favourite_type
    FROM visits
    WHERE kind IS NOT NULL
    GROUP BY person_id, kind
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, kind) = 1
)
SELECT person_id, count(event_date) AS n_events,
       coalesce(sum(ticket_price), 0)::DECIMAL(20, 2) AS spend,
       min(event_date) AS first_date, max(event_date) AS last_date,
       ((200 * sum(rating) + count(rating)) // (2 * count(rating)))::DOUBLE / 100 AS avg_rating,
       favourite_type
FROM person
LEFT JOIN visits USING (person_id)
LEFT JOIN favourites USING (person_id)
GROUP BY person_id, favourite_type
