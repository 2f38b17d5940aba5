-- Dispositions with their alarm's camera, time and UTC month; dispositions without an alarm are left out.
WITH loc AS (SELECT DISTINCT alarm_id, camera_id, alarm_ts FROM alarms)
SELECT d.disposition_id, d.alarm_id, loc.camera_id, loc.alarm_ts AT TIME ZONE 'UTC' AS alarm_ts, d.outcome,
       d.operator_id, d.acknowledged_at AT TIME ZONE 'UTC' AS acknowledged_at,
       d.dispatched_at AT TIME ZONE 'UTC' AS dispatched_at, current_localtimestamp() AS created_at,
       CAST(date_trunc('month', loc.alarm_ts AT TIME ZONE 'UTC') AS DATE) AS alarm_month
FROM dispositions d JOIN loc ON loc.alarm_id = d.alarm_id
