WITH erased AS (
    SELECT person_id FROM person
    WHERE person_id IN (SELECT person_id FROM change_feed WHERE kind = 'delete_person')
),
retired AS (
    SELECT person_id FROM artist
    WHERE person_id IN (SELECT person_id FROM change_feed WHERE kind = 'delete_artist')
       OR person_id IN (FROM erased)
),
closed AS (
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
),
fates(table_name, removed) AS (
    SELECT 'person', person_id IN (FROM erased) FROM person
    UNION ALL
    SELECT 'phone', person_id IN (FROM erased) FROM phone
    UNION ALL
    SELECT 'activity', activity_id IN (FROM dropped) FROM activity
    UNION ALL
    SELECT 'venue', venue_id IN (FROM closed) FROM venue
    UNION ALL
    SELECT 'live_event', event_id IN (FROM cancelled) FROM live_event
    UNION ALL
    SELECT 'artist', person_id IN (FROM retired) FROM artist
    UNION ALL
    SELECT 'booking', person_id IN (FROM retired) OR event_id IN (FROM cancelled) FROM booking
    UNION ALL
    SELECT 'attendance', person_id IN (FROM erased) OR event_id IN (FROM cancelled) FROM attendance
)
SELECT table_name, count(*) FILTER (removed IS NOT TRUE) AS rows_kept,
       count(*) FILTER (removed) AS rows_removed
FROM fates
GROUP BY table_name
