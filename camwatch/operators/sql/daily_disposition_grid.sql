-- Disposition and false-alarm pair counts per camera and UTC date over the whole alarm date range.
WITH bounds AS (
    SELECT CAST(min(alarm_ts AT TIME ZONE 'UTC') AS DATE) AS lo, CAST(max(alarm_ts AT TIME ZONE 'UTC') AS DATE) AS hi
    FROM alarms
), cal AS (
    SELECT CAST(d AS DATE) AS alarm_date FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) t(d)
), daily AS (
    SELECT a.camera_id, CAST(a.alarm_ts AT TIME ZONE 'UTC' AS DATE) AS alarm_date, count(*) AS n,
           count(*) FILTER (WHERE d.outcome = 'false_alarm') AS f
    FROM alarms a JOIN dispositions d ON d.alarm_id = a.alarm_id
    GROUP BY ALL
)
SELECT c.camera_id, c.camera_name, cal.alarm_date,
       CAST(coalesce(daily.n, 0) AS BIGINT) AS disposition_count,
       CAST(coalesce(daily.f, 0) AS BIGINT) AS false_alarm_count
FROM cameras c CROSS JOIN cal
LEFT JOIN daily ON daily.camera_id = c.camera_id AND daily.alarm_date = cal.alarm_date
