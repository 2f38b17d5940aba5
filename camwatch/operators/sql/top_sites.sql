-- The ten sites with the most alarm rows in [2026-06-01, 2026-06-22) UTC.
SELECT s.site_id, s.customer_id, s.customer_name, s.site_name, s.region, count(*) AS alarm_count
FROM alarms a JOIN cameras c ON c.camera_id = a.camera_id JOIN sites s ON s.site_id = c.site_id
WHERE a.alarm_ts >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND a.alarm_ts < TIMESTAMPTZ '2026-06-22 00:00:00+00'
GROUP BY ALL
ORDER BY alarm_count DESC, s.site_id
LIMIT 10
