-- Seven-day rolling false alarms and dispositions per camera and date, and their ratio at 4 decimals.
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
), grid AS (
    SELECT c.camera_id, c.camera_name, cal.alarm_date, coalesce(daily.n, 0) AS n, coalesce(daily.f, 0) AS f
    FROM cameras c CROSS JOIN cal
    LEFT JOIN daily ON daily.camera_id = c.camera_id AND daily.alarm_date = cal.alarm_date
), rolled AS (
    SELECT camera_id, camera_name, alarm_date,
           CAST(sum(f) OVER w AS BIGINT) AS rf, CAST(sum(n) OVER w AS BIGINT) AS rn
    FROM grid WINDOW w AS (PARTITION BY camera_id ORDER BY alarm_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT camera_id, camera_name, alarm_date, rf AS rolling_false_alarms_7d, rn AS rolling_dispositions_7d,
       CASE WHEN rn > 0 THEN CAST((2 * rf * 10000 + rn) // (2 * rn) AS DOUBLE) / 10000 END AS false_alarm_rate_7d
FROM rolled
