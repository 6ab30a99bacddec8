WITH pooled(table_name, seq, spelling) AS (
    SELECT 'activity', NULL, activity_name FROM activity
    UNION ALL
    SELECT 'venue', NULL, venue_name FROM venue
    UNION ALL
    SELECT 'artist', NULL, stage_name FROM artist
    UNION ALL
    SELECT 'live_event', NULL, venue_id || '|' || event_date || '|' || event_time FROM live_event
    UNION ALL
    SELECT DISTINCT entity, seq, CASE entity
        WHEN 'activity' THEN activity_name
        WHEN 'venue' THEN venue_name
        WHEN 'artist' THEN stage_name
        WHEN 'live_event' THEN venue_id || '|' || event_date || '|' || event_time
    END
    FROM entity_feed
)
SELECT table_name, min(spelling) AS key_text, count(*) AS n_rows, count(*) - count(seq) AS n_stored
FROM pooled
WHERE spelling IS NOT NULL
GROUP BY table_name, if(table_name = 'live_event', spelling, lower(strip_accents(spelling)))
HAVING n_rows > 1
