WITH busy AS (
    SELECT person_id, count(*) AS n_events
    FROM booking
    GROUP BY person_id
    QUALIFY n_events * count(*) OVER () > sum(n_events) OVER ()
)
SELECT stage_name, n_events FROM busy JOIN artist USING (person_id)
