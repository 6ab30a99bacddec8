WITH screened AS (
    SELECT DISTINCT seq, phone_number, CASE
        WHEN length(phone_number) > 9 THEN 'type'
        WHEN phone_number IS NULL THEN 'not_null'
        WHEN NOT regexp_full_match(phone_number, '[0-9]{9}') THEN 'check'
        WHEN person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM person)
            THEN 'foreign_key'
        WHEN phone_number IN (SELECT phone_number FROM phone) THEN 'primary_key'
    END AS fault
    FROM entity_feed
    WHERE entity = 'phone'
),
judged AS (
    SELECT seq, phone_number, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN seq > min(seq) OVER (PARTITION BY fault, phone_number) THEN 'primary_key'
    END AS rule
    FROM screened
)
SELECT seq, phone_number, rule IS NULL AS accepted, rule FROM judged
