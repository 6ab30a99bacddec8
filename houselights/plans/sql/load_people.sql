WITH screened AS (
    SELECT DISTINCT seq, person_id, CASE
        WHEN greatest(length(first_name), length(surname1), length(surname2)) > 40
            OR length(email) > 50 THEN 'type'
        WHEN person_id IS NULL THEN 'not_null'
        WHEN NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
            THEN 'check'
        WHEN person_id IN (SELECT person_id FROM person) THEN 'primary_key'
    END AS fault
    FROM entity_feed
    WHERE entity = 'person'
),
judged AS (
    SELECT seq, person_id, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN seq > min(seq) OVER (PARTITION BY fault, person_id) THEN 'primary_key'
    END AS rule
    FROM screened
)
SELECT seq, person_id, rule IS NULL AS accepted, rule FROM judged
