SELECT DISTINCT seq, event_id, person_id, fee FROM booking_feed WHERE fee <= 0
