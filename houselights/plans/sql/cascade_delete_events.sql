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
SELECT 'venue' AS table_name, venue_id AS row_id, NULL::BIGINT AS person_id FROM closed
UNION ALL
SELECT 'activity', activity_id, NULL FROM dropped
UNION ALL
SELECT 'live_event', event_id, NULL FROM cancelled
UNION ALL
SELECT 'booking', event_id, person_id FROM booking SEMI JOIN cancelled USING (event_id)
UNION ALL
SELECT 'attendance', event_id, person_id FROM attendance SEMI JOIN cancelled USING (event_id)
