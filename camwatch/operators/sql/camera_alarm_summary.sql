-- Per camera, alarm-disposition pairs and false-alarm pairs in [2026-06-07, 2026-06-22), worst first.
WITH pairs AS (
    SELECT a.camera_id, d.outcome
    FROM alarms a LEFT JOIN dispositions d ON d.alarm_id = a.alarm_id
    WHERE a.alarm_ts >= TIMESTAMPTZ '2026-06-07 00:00:00+00' AND a.alarm_ts < TIMESTAMPTZ '2026-06-22 00:00:00+00'
), per_camera AS (
    SELECT camera_id, count(*) AS n, count(*) FILTER (WHERE outcome = 'false_alarm') AS f FROM pairs GROUP BY camera_id
)
SELECT c.camera_id, c.camera_name, coalesce(p.n, 0) AS recent_alarms, coalesce(p.f, 0) AS recent_false_alarms
FROM cameras c LEFT JOIN per_camera p ON p.camera_id = c.camera_id
ORDER BY recent_false_alarms DESC, recent_alarms DESC, c.camera_id
