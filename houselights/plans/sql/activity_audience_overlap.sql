WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY activity_id) AS people
    FROM (SELECT DISTINCT activity_id, person_id FROM attendance JOIN live_event USING (event_id))
)
SELECT a.activity_id AS activity_a, b.activity_id AS activity_b, count(*) AS shared_people,
       shared_people / (a.people + b.people - shared_people) AS overlap
FROM audiences a
JOIN audiences b ON a.person_id = b.person_id AND a.activity_id < b.activity_id
GROUP BY a.activity_id, b.activity_id, a.people, b.people
HAVING 10 * shared_people >= a.people + b.people - shared_people
