WITH person_ids AS (
    SELECT person_id, new_person_id
    FROM (
        FROM change_feed
        WHERE kind = 'rekey_person'
        QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY seq DESC) = 1
    )
    SEMI JOIN person USING (person_id)
    WHERE new_person_id IS NOT NULL AND new_person_id NOT IN (SELECT person_id FROM person)
    QUALIFY row_number() OVER (PARTITION BY new_person_id ORDER BY seq) = 1
),
event_ids AS (
    SELECT event_id, new_event_id
    FROM (
        FROM change_feed
        WHERE kind = 'rekey_event'
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq DESC) = 1
    )
    SEMI JOIN live_event USING (event_id)
    WHERE new_event_id IS NOT NULL AND new_event_id NOT IN (SELECT event_id FROM live_event)
    QUALIFY row_number() OVER (PARTITION BY new_event_id ORDER BY seq) = 1
),
venue_ids AS (
    SELECT venue_id, new_venue_id
    FROM (
        FROM change_feed
        WHERE kind = 'rekey_venue'
        QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY seq DESC) = 1
    )
    SEMI JOIN venue USING (venue_id)
    WHERE new_venue_id IS NOT NULL AND new_venue_id NOT IN (SELECT venue_id FROM venue)
    QUALIFY row_number() OVER (PARTITION BY new_venue_id ORDER BY seq) = 1
),
activity_ids AS (
    SELECT activity_id, new_activity_id
    FROM (
        FROM change_feed
        WHERE kind = 'rekey_activity'
        QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY seq DESC) = 1
    )
    SEMI JOIN activity USING (activity_id)
    WHERE new_activity_id IS NOT NULL AND new_activity_id NOT IN (SELECT activity_id FROM activity)
    QUALIFY row_number() OVER (PARTITION BY new_activity_id ORDER BY seq) = 1
),
all_rows AS (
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
)
SELECT table_name, count(*) AS n_rows,
       count(coalesce(new_person_id, new_event_id, new_venue_id, new_activity_id)) AS rows_rewritten
FROM all_rows
LEFT JOIN person_ids USING (person_id)
LEFT JOIN event_ids USING (event_id)
LEFT JOIN venue_ids USING (venue_id)
LEFT JOIN activity_ids USING (activity_id)
GROUP BY table_name
