SELECT DISTINCT seq, venue_id, try_cast(f.capacity AS INTEGER) AS capacity
FROM entity_feed f
WHERE entity = 'venue'
  AND regexp_full_match(f.capacity, '-?[0-9]+')
  AND try_cast(f.capacity AS INTEGER) <= 0
