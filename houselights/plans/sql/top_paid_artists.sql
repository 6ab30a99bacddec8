SELECT stage_name, event_name, fee
FROM booking
JOIN artist USING (person_id)
JOIN live_event USING (event_id)
QUALIFY fee IS NOT DISTINCT FROM max(fee) OVER (PARTITION BY event_id)
