SELECT DISTINCT seq, person_id, phone_number
FROM entity_feed
WHERE entity = 'phone' AND NOT regexp_full_match(phone_number, '[0-9]{9}')
