SELECT f.seq, f.person_id, event_id, min(c.seq) AS cancel_seq, f.seq > cancel_seq AS after_cancel
FROM attendance_feed f
JOIN change_feed c USING (event_id)
WHERE kind = 'delete_event' AND f.person_id IS NOT NULL
GROUP BY f.seq, f.person_id, event_id
