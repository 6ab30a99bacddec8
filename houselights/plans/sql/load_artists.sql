-- The recursion inserts the rows one at a time, carrying the keys that have been accepted.
WITH RECURSIVE screened AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY seq) AS turn, seq, person_id,
           lower(strip_accents(stage_name)) AS second_key,
           person_id IN (SELECT person_id FROM artist) AS id_stored,
           second_key IN (SELECT lower(strip_accents(stage_name)) FROM artist) AS second_stored,
           CASE
               WHEN length(stage_name) > 30 OR length(bio) > 100 THEN 'type'
               WHEN person_id IS NULL THEN 'not_null'
               WHEN person_id NOT IN (SELECT person_id FROM person) THEN 'foreign_key'
           END AS fault
    FROM (SELECT DISTINCT * FROM entity_feed WHERE entity = 'artist')
),
inserts(turn, rule, ids, second_keys) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, []::BIGINT[], []::VARCHAR[]
    UNION ALL
    SELECT s.turn,
           CASE
               WHEN fault IS NOT NULL THEN fault
               WHEN id_stored OR list_contains(ids, person_id) THEN 'primary_key'
               WHEN second_stored OR list_contains(second_keys, second_key) THEN 'unique'
           END AS broken,
           if(broken IS NULL, list_append(ids, person_id), ids),
           if(broken IS NULL, list_append(second_keys, second_key), second_keys)
    FROM inserts
    JOIN screened s ON s.turn = inserts.turn + 1
)
SELECT seq, person_id, rule IS NULL AS accepted, rule FROM screened JOIN inserts USING (turn)
