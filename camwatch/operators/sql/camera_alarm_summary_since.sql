-- Per camera, its alarm rows from 2026-06-07 on and how many false-alarm dispositions they have, worst first.
WITH false_alarms AS (
    SELECT alarm_id, count(*) AS n FROM dispositions WHERE outcome = 'false_alarm' GROUP BY alarm_id
), recent AS (
    SELECT a.camera_id, count(*) AS alarm_rows, sum(coalesce(f.n, 0)) AS false_rows
    FROM alarms a LEFT JOIN false_alarms f USING (alarm_id)
    WHERE a.alarm_ts >= TIMESTAMPTZ '2026-06-07 00:00:00+00'
    GROUP BY a.camera_id
)
SELECT camera_id, camera_name, CAST(coalesce(alarm_rows, 0) AS BIGINT) AS recent_alarms,
       CAST(coalesce(false_rows, 0) AS BIGINT) AS recent_false_alarms
FROM cameras LEFT JOIN recent USING (camera_id)
ORDER BY recent_false_alarms DESC, recent_alarms DESC, camera_id
