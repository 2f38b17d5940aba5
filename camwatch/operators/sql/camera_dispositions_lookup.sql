-- Camera 7's dispositions with alarm time in [2026-06-01, 2026-06-15).
WITH loc AS (SELECT DISTINCT alarm_id, camera_id, alarm_ts FROM alarms)
SELECT d.disposition_id, d.alarm_id, loc.camera_id, loc.alarm_ts AT TIME ZONE 'UTC' AS alarm_ts, d.outcome,
       d.operator_id, d.acknowledged_at AT TIME ZONE 'UTC' AS acknowledged_at,
       d.dispatched_at AT TIME ZONE 'UTC' AS dispatched_at
FROM dispositions d JOIN loc ON loc.alarm_id = d.alarm_id
WHERE loc.camera_id = 7 AND loc.alarm_ts >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
  AND loc.alarm_ts < TIMESTAMPTZ '2026-06-15 00:00:00+00'
