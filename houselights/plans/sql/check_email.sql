SELECT DISTINCT seq, person_id, email
FROM entity_feed
WHERE entity = 'person'
  AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
