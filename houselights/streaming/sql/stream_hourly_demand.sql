SELECT event_id, date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS hour_start,
       count(DISTINCT seq) AS requests
FROM attendance_feed
WHERE event_id IS NOT NULL AND sent_at IS NOT NULL
GROUP BY ALL
