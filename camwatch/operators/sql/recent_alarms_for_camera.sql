-- CAM-00013's 20 newest stored alarms, oldest first.
WITH newest AS (
    SELECT alarm_id, camera_id, event_ts, alarm_type, metadata FROM alarm_store WHERE camera_id = 'CAM-00013'
    ORDER BY event_ts DESC, alarm_id DESC LIMIT 20
)
SELECT row_number() OVER (ORDER BY event_ts, alarm_id) AS position, alarm_id, camera_id,
       event_ts AT TIME ZONE 'UTC' AS event_ts, alarm_type, metadata
FROM newest ORDER BY position
