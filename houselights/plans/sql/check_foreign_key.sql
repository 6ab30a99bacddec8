WITH pooled AS (
    SELECT 'person' AS table_name, person_id FROM person
    UNION ALL BY NAME
    SELECT 'phone' AS table_name, person_id FROM phone
    UNION ALL BY NAME
    SELECT 'activity' AS table_name, activity_id FROM activity
    UNION ALL BY NAME
    SELECT 'venue' AS table_name, venue_id FROM venue
    UNION ALL BY NAME
    SELECT 'live_event' AS table_name, event_id, venue_id, activity_id FROM live_event
    UNION ALL BY NAME
    SELECT 'artist' AS table_name, person_id FROM artist
    UNION ALL BY NAME
    SELECT 'booking' AS table_name, person_id, event_id FROM booking
    UNION ALL BY NAME
    SELECT 'attendance' AS table_name, person_id, event_id FROM attendance
    UNION ALL BY NAME
    SELECT DISTINCT entity AS table_name, seq, person_id, event_id, venue_id, activity_id
    FROM entity_feed
    UNION ALL BY NAME
    SELECT DISTINCT 'booking' AS table_name, seq, person_id, event_id FROM booking_feed
    UNION ALL BY NAME
    SELECT DISTINCT 'attendance' AS table_name, seq, person_id, event_id FROM attendance_feed
),
ids AS (
    UNPIVOT pooled ON person_id, event_id, venue_id, activity_id INTO NAME column_name VALUE id
),
declared(table_name, column_name, parent) AS (
    VALUES ('phone', 'person_id', 'person'), ('artist', 'person_id', 'person'),
           ('live_event', 'venue_id', 'venue'), ('live_event', 'activity_id', 'activity'),
           ('booking', 'person_id', 'artist'), ('booking', 'event_id', 'live_event'),
           ('attendance', 'person_id', 'person'), ('attendance', 'event_id', 'live_event')
),
parents AS (
    SELECT table_name AS parent, column_name, id, bool_or(seq IS NULL) AS is_stored
    FROM ids
    GROUP BY ALL
)
SELECT table_name, column_name, id AS missing_id, count(*) AS n_rows,
       is_stored IS NOT NULL AS parent_in_feed
FROM ids
JOIN declared USING (table_name, column_name)
LEFT JOIN parents USING (parent, column_name, id)
WHERE is_stored IS NOT TRUE
GROUP BY ALL
