SELECT a.person_id,
       (SELECT count(*) FROM booking WHERE person_id = a.person_id) AS n_bookings,
       (SELECT coalesce(sum(fee), 0) FROM booking WHERE person_id = a.person_id)::DECIMAL(20, 2)
           AS total_fees,
       count(DISTINCT t.person_id) AS audience,
       ((200 * sum(rating) + count(rating)) // (2 * count(rating)))::DOUBLE / 100 AS avg_rating
FROM artist a
LEFT JOIN booking b ON b.person_id = a.person_id
LEFT JOIN attendance t ON t.event_id = b.event_id
GROUP BY a.person_id
