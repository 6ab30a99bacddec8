-- The recursion inserts the rows one at a time, carrying the keys that have been accepted.
WITH RECURSIVE screened AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY seq) AS turn, seq, event_id,
           venue_id || '|' || event_date || event_time AS second_key,
           event_id IN (SELECT event_id FROM live_event) AS id_stored,
           second_key IN (SELECT venue_id || '|' || event_date || event_time FROM live_event)
               AS second_stored,
           CASE
               WHEN length(event_name) > 80 OR length(description) > 100
                   OR NOT regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   OR event_date < '0001'
                   OR (event_date IS NOT NULL AND try_cast(event_date AS DATE) IS NULL)
                   OR NOT regexp_full_match(event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                   OR NOT regexp_full_match(ticket_price, '-?0*[0-9]{1,4}(\.[0-9]+)?')
                   OR abs(try_cast(ticket_price AS DECIMAL(30, 2))) > 9999.99 THEN 'type'
               WHEN event_id IS NULL OR event_date IS NULL OR event_time IS NULL
                   OR ticket_price IS NULL THEN 'not_null'
               WHEN (venue_id IS NOT NULL AND venue_id NOT IN (SELECT venue_id FROM venue))
                   OR (activity_id IS NOT NULL
                       AND activity_id NOT IN (SELECT activity_id FROM activity))
                   THEN 'foreign_key'
           END AS fault
    FROM (SELECT DISTINCT * FROM entity_feed WHERE entity = 'live_event')
),
inserts(turn, rule, ids, second_keys) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, []::BIGINT[], []::VARCHAR[]
    UNION ALL
    SELECT s.turn,
           CASE
               WHEN fault IS NOT NULL THEN fault
               WHEN id_stored OR list_contains(ids, event_id) THEN 'primary_key'
               WHEN second_stored OR list_contains(second_keys, second_key) THEN 'unique'
           END AS broken,
           if(broken IS NULL, list_append(ids, event_id), ids),
           if(broken IS NULL, list_append(second_keys, second_key), second_keys)
    FROM inserts
    JOIN screened s ON s.turn = inserts.turn + 1
)
SELECT seq, event_id, rule IS NULL AS accepted, rule FROM screened JOIN inserts USING (turn)
