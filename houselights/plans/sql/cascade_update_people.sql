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
holders(table_name, person_id, event_id, phone_number) AS (
    SELECT 'person', person_id, NULL, NULL FROM person
    UNION ALL
    SELECT 'phone', person_id, NULL, phone_number FROM phone
    UNION ALL
    SELECT 'artist', person_id, NULL, NULL FROM artist
    UNION ALL
    SELECT 'booking', person_id, event_id, NULL FROM booking
    UNION ALL
    SELECT 'attendance', person_id, event_id, NULL FROM attendance
)
SELECT table_name, person_id AS old_person_id, new_person_id, event_id, phone_number
FROM holders
JOIN person_ids USING (person_id)
