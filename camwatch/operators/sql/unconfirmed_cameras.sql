-- Cameras with predictions but no true_alarm in the 14 days up to the latest alarm (both ends included).
WITH anchor AS (SELECT max(alarm_ts) AS a FROM alarms),
predicted AS (
    SELECT DISTINCT a.camera_id FROM alarms a JOIN model_predictions p ON p.alarm_id = a.alarm_id
), confirmed AS (
    SELECT DISTINCT a.camera_id FROM alarms a JOIN dispositions d ON d.alarm_id = a.alarm_id, anchor
    WHERE d.outcome = 'true_alarm' AND epoch_us(a.alarm_ts) >= epoch_us(anchor.a) - 14 * 86400000000
      AND a.alarm_ts <= anchor.a
)
SELECT c.camera_id, c.camera_name, s.site_id, s.site_name, s.customer_id, s.customer_name
FROM predicted p JOIN cameras c ON c.camera_id = p.camera_id JOIN sites s ON s.site_id = c.site_id
WHERE p.camera_id NOT IN (SELECT camera_id FROM confirmed)
ORDER BY c.camera_id
