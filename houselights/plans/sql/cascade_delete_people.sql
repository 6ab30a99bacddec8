WITH erased AS (
    SELECT person_id FROM person
    WHERE person_id IN (SELECT person_id FROM change_feed WHERE kind = 'delete_person')
),
retired AS (
    SELECT person_id FROM artist
    WHERE person_id IN (SELECT person_id FROM change_feed WHERE kind = 'delete_artist')
       OR person_id IN (FROM erased)
)
SELECT 'person' AS table_name, person_id, NULL::BIGINT AS event_id, NULL::VARCHAR AS phone_number
FROM erased
UNION ALL
SELECT 'phone', person_id, NULL, phone_number FROM phone SEMI JOIN erased USING (person_id)
UNION ALL
SELECT 'artist', person_id, NULL, NULL FROM retired
UNION ALL
SELECT 'booking', person_id, event_id, NULL FROM booking SEMI JOIN retired USING (person_id)
UNION ALL
SELECT 'attendance', person_id, event_id, NULL FROM attendance SEMI JOIN erased USING (person_id)
