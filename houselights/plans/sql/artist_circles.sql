-- The lowest id spreads along the links until no label changes.
WITH RECURSIVE line_ups AS (FROM booking SEMI JOIN artist USING (person_id)),
links AS MATERIALIZED (
    SELECT DISTINCT x.person_id AS a, y.person_id AS b
    FROM line_ups x
    JOIN line_ups y USING (event_id)
),
labels(person_id, label) USING KEY (person_id) AS (
    SELECT person_id, person_id FROM artist
    UNION ALL
    SELECT links.b, min(changed.label)
    FROM labels changed
    JOIN links ON links.a = changed.person_id
    JOIN recurring.labels known ON known.person_id = links.b
    WHERE changed.label < known.label
    GROUP BY links.b
)
SELECT person_id, label AS circle_id, count(*) OVER (PARTITION BY label) AS circle_size FROM labels
