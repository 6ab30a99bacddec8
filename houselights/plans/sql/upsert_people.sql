WITH versions AS (
    SELECT person_id, first_name, surname1, surname2, email
    FROM entity_feed
    WHERE entity = 'person'
      AND person_id IS NOT NULL
      AND greatest(length(first_name), length(surname1), length(surname2), 0) <= 40
      AND (length(email) <= 50
           AND regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'))
          IS NOT FALSE
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY seq DESC) = 1
),
changed AS (FROM versions EXCEPT FROM person)
SELECT *, if(person_id IN (SELECT person_id FROM person), 'updated', 'inserted') AS outcome
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM person ANTI JOIN changed USING (person_id)
