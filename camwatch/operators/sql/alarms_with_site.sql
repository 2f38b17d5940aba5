-- Alarm rows with a listed camera and site, with camera, site and customer details.
SELECT a.alarm_id, a.camera_id, a.alarm_ts AT TIME ZONE 'UTC' AS alarm_ts, a.alarm_type, c.camera_name,
       s.site_id, s.site_name, s.customer_id, s.customer_name, s.region
FROM alarms a JOIN cameras c ON c.camera_id = a.camera_id JOIN sites s ON s.site_id = c.site_id
