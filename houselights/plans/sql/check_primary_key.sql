WITH pooled AS (
    SELECT 'person' AS table_name, person_id FROM person
    UNION ALL BY NAME
    SELECT DISTINCT 'person' AS table_name, seq, person_id
    FROM entity_feed WHERE entity = 'person'
    UNION ALL BY NAME
    SELECT 'phone' AS table_name, phone_number FROM phone
    UNION ALL BY NAME
    SELECT DISTINCT 'phone' AS table_name, seq, phone_number
    FROM entity_feed WHERE entity = 'phone'
    UNION ALL BY NAME
    SELECT 'activity' AS table_name, activity_id FROM activity
    UNION ALL BY NAME
    SELECT DISTINCT 'activity' AS table_name, seq, activity_id
    FROM entity_feed WHERE entity = 'activity'
    UNION ALL BY NAME
    SELECT 'venue' AS table_name, venue_id FROM venue
    UNION ALL BY NAME
    SELECT DISTINCT 'venue' AS table_name, seq, venue_id
    FROM entity_feed WHERE entity = 'venue'
    UNION ALL BY NAME
    SELECT 'live_event' AS table_name, event_id FROM live_event
    UNION ALL BY NAME
    SELECT DISTINCT 'live_event' AS table_name, seq, event_id
    FROM entity_feed WHERE entity = 'live_event'
    UNION ALL BY NAME
    SELECT 'artist' AS table_name, person_id FROM artist
    UNION ALL BY NAME
    SELECT DISTINCT 'artist' AS table_name, seq, person_id
    FROM entity_feed WHERE entity = 'artist'
    UNION ALL BY NAME
    SELECT 'booking' AS table_name, person_id, event_id FROM booking
    UNION ALL BY NAME
    SELECT DISTINCT 'booking' AS table_name, seq, person_id, event_id FROM booking_feed
    UNION ALL BY NAME
    SELECT 'attendance' AS table_name, person_id, event_id FROM attendance
    UNION ALL BY NAME
    SELECT DISTINCT 'attendance' AS table_name, seq, person_id, event_id FROM attendance_feed
)
SELECT table_name, person_id, event_id, venue_id, activity_id, phone_number,
       CASE WHEN list_count([person_id, event_id, venue_id, activity_id, length(phone_number)])
                 < if(table_name IN ('booking', 'attendance'), 2, 1)
            THEN 'not_null' ELSE 'primary_key' END AS rule,
       count(*) AS n_rows, count(*) - count(seq) AS n_stored
FROM pooled
GROUP BY table_name, person_id, event_id, venue_id, activity_id, phone_number
HAVING rule = 'not_null' OR n_rows > 1
