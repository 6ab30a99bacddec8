WITH closed AS (
    SELECT venue_id FROM venue
    WHERE venue_id IN (SELECT venue_id FROM change_feed WHERE kind = 'delete_venue')
),
dropped AS (
    SELECT activity_id FROM activity
    WHERE activity_id IN (SELECT activity_id FROM change_feed WHERE kind = 'delete_activity')
),
cancelled AS (
    SELECT event_id FROM live_event
    WHERE event_id IN (SELECT event_id FROM change_feed WHERE kind = 'delete_event')
       OR venue_id IN (FROM closed)
       OR activity_id IN (FROM dropped)
)
SELECT person_id, email,
       (SELECT string_agg(phone_number, ',' ORDER BY phone_number)
        FROM phone WHERE phone.person_id = p.person_id) AS phones,
       count(*) AS n_tickets, sum(ticket_price)::DECIMAL(20, 2) AS refund
FROM person p
JOIN attendance USING (person_id)
JOIN live_event USING (event_id)
WHERE event_date > DATE '2026-06-30' AND event_id IN (FROM cancelled)
GROUP BY p.person_id, email
