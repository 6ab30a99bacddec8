SELECT person_id, event_id, seq, a.rating AS old_rating, new_rating AS rating
FROM change_feed
JOIN attendance a USING (person_id, event_id)
WHERE kind = 'set_rating' AND (new_rating IS NULL OR new_rating BETWEEN 0 AND 5)
QUALIFY row_number() OVER (PARTITION BY person_id, event_id ORDER BY seq DESC) = 1
