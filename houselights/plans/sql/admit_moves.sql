WITH judged AS (
    SELECT DISTINCT seq, c.event_id, new_venue_id, CASE
        WHEN new_venue_id <> e.venue_id
            AND capacity < (SELECT count(*) FROM attendance a WHERE a.event_id = c.event_id)
            THEN 'capacity'
    END AS rule
    FROM change_feed c
    LEFT JOIN live_event e ON e.event_id = c.event_id
    LEFT JOIN venue v ON v.venue_id = c.new_venue_id
    WHERE kind = 'move_event'
)
SELECT seq, event_id, new_venue_id, rule IS NULL AS accepted, rule FROM judged
