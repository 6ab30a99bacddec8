SELECT * FROM (
    SELECT 'attendance_feed' AS feed, seq, person_id, event_id, rating FROM attendance_feed
    UNION
    SELECT 'change_feed', seq, person_id, event_id, new_rating
    FROM change_feed
    WHERE kind = 'set_rating'
)
WHERE rating < 0 OR rating > 5
