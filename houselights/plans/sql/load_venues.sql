-- The recursion inserts the rows one at a time, carrying the keys that have been accepted.
WITH RECURSIVE screened AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY seq) AS turn, seq, venue_id,
           lower(strip_accents(venue_name)) AS second_key,
           venue_id IN (SELECT venue_id FROM venue) AS id_stored,
           second_key IN (SELECT lower(strip_accents(venue_name)) FROM venue) AS second_stored,
           CASE
               WHEN length(venue_name) > 40 OR length(address) > 50 OR length(city) > 30
                   OR length(features) > 100
                   OR NOT regexp_full_match(capacity, '-?[0-9]+')
                   OR (capacity IS NOT NULL AND try_cast(capacity AS INTEGER) IS NULL)
                   OR NOT regexp_full_match(rent, '-?0*[0-9]{1,6}(\.[0-9]+)?')
                   OR abs(try_cast(rent AS DECIMAL(30, 2))) > 999999.99 THEN 'type'
               WHEN venue_id IS NULL OR capacity IS NULL OR rent IS NULL THEN 'not_null'
               WHEN try_cast(capacity AS INTEGER) < 1 THEN 'check'
           END AS fault
    FROM (SELECT DISTINCT * FROM entity_feed WHERE entity = 'venue')
),
inserts(turn, rule, ids, second_keys) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, []::BIGINT[], []::VARCHAR[]
    UNION ALL
    SELECT s.turn,
           CASE
               WHEN fault IS NOT NULL THEN fault
               WHEN id_stored OR list_contains(ids, venue_id) THEN 'primary_key'
               WHEN second_stored OR list_contains(second_keys, second_key) THEN 'unique'
           END AS broken,
           if(broken IS NULL, list_append(ids, venue_id), ids),
           if(broken IS NULL, list_append(second_keys, second_key), second_keys)
    FROM inserts
    JOIN screened s ON s.turn = inserts.turn + 1
)
SELECT seq, venue_id, rule IS NULL AS accepted, rule FROM screened JOIN inserts USING (turn)
