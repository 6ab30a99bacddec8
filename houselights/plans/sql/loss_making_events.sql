SELECT * FROM (
    SELECT event_name,
           (SELECT sum(fee) FROM booking WHERE event_id = e.event_id)::DECIMAL(20, 2)
               AS artist_cost,
           ((SELECT count(*) FROM attendance WHERE event_id = e.event_id)
               * ticket_price)::DECIMAL(20, 2) AS revenue
    FROM live_event e
)
WHERE artist_cost > revenue
