SELECT event_name,
       ((200 * sum(rating) + count(rating)) // (2 * count(rating)))::DOUBLE / 100 AS avg_rating,
       count(rating) AS n_ratings
FROM live_event
JOIN attendance USING (event_id)
GROUP BY event_id, event_name
HAVING n_ratings >= 3
ORDER BY avg_rating DESC
