SELECT *, (revenue - artist_cost - rent)::DECIMAL(20, 2) AS profit
FROM (
    SELECT e.event_id,
           ((SELECT count(*) FROM attendance a WHERE a.event_id = e.event_id)
               * ticket_price)::DECIMAL(20, 2) AS revenue,
           coalesce(sum(fee), 0)::DECIMAL(20, 2) AS artist_cost,
           count(person_id) - count(fee) AS unpriced_bookings,
           coalesce(v.rent, 0)::DECIMAL(8, 2) AS rent
    FROM live_event e
    LEFT JOIN venue v USING (venue_id)
    LEFT JOIN booking USING (event_id)
    GROUP BY e.event_id, ticket_price, v.rent
)
