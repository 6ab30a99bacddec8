-- The lowest id spreads along the links until no label changes.
WITH RECURSIVE clues AS (
    SELECT person_id, [lower(email)] AS clue FROM person WHERE email <> ''
    UNION ALL
    SELECT person_id, [lower(strip_accents(part)) FOR part IN [first_name, surname1, surname2]]
    FROM person
    WHERE first_name <> '' AND surname1 <> '' AND surname2 <> ''
),
links AS MATERIALIZED (
    SELECT DISTINCT x.person_id AS a, y.person_id AS b FROM clues x JOIN clues y USING (clue)
),
labels(person_id, label) USING KEY (person_id) AS (
    SELECT person_id, person_id FROM person
    UNION ALL
    SELECT links.b, min(changed.label)
    FROM labels changed
    JOIN links ON links.a = changed.person_id
    JOIN recurring.labels known ON known.person_id = links.b
    WHERE changed.label < known.label
    GROUP BY links.b
)
SELECT person_id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size
FROM labels
QUALIFY group_size > 1
