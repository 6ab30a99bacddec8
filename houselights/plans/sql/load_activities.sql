-- The recursion inserts the rows one at a time, carrying the keys that have been accepted.
WITH RECURSIVE screened AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY seq) AS turn, seq, activity_id,
           lower(strip_accents(activity_name)) AS second_key,
           activity_id IN (SELECT activity_id FROM activity) AS id_stored,
           second_key IN (SELECT lower(strip_accents(activity_name)) FROM activity)
               AS second_stored,
           CASE
               WHEN length(activity_name) > 80 OR length(activity_type) > 40 THEN 'type'
               WHEN activity_id IS NULL THEN 'not_null'
           END AS fault
    FROM (SELECT DISTINCT * FROM entity_feed WHERE entity = 'activity')
),
inserts(turn, rule, ids, second_keys) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, []::BIGINT[], []::VARCHAR[]
    UNION ALL
    SELECT s.turn,
           CASE
               WHEN fault IS NOT NULL THEN fault
               WHEN id_stored OR list_contains(ids, activity_id) THEN 'primary_key'
               WHEN second_stored OR list_contains(second_keys, second_key) THEN 'unique'
           END AS broken,
           if(broken IS NULL, list_append(ids, activity_id), ids),
           if(broken IS NULL, list_append(second_keys, second_key), second_keys)
    FROM inserts
    JOIN screened s ON s.turn = inserts.turn + 1
)
SELECT seq, activity_id, rule IS NULL AS accepted, rule FROM screened JOIN inserts USING (turn)
