-- Rolling false-alarm rate with the rate a week earlier, the relative change and a >50% flag, exact in integers.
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
           CAST(sum(f) OVER w AS HUGEINT) AS rf, CAST(sum(n) OVER w AS HUGEINT) AS rn
    FROM grid WINDOW w AS (PARTITION BY camera_id ORDER BY alarm_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), lagged AS (
    SELECT *, lag(rf, 7) OVER w AS pf, lag(rn, 7) OVER w AS pn
    FROM rolled WINDOW w AS (PARTITION BY camera_id ORDER BY alarm_date)
), changed AS (
    SELECT *, rf * pn - pf * rn AS num, pf * rn AS den FROM lagged WHERE rn > 0
)
SELECT camera_id, camera_name, alarm_date,
       CAST(rf AS BIGINT) AS rolling_false_alarms_7d, CAST(rn AS BIGINT) AS rolling_dispositions_7d,
       CAST((2 * rf * 10000 + rn) // (2 * rn) AS DOUBLE) / 10000 AS false_alarm_rate_7d,
       CASE WHEN pn > 0 THEN CAST((2 * pf * 10000 + pn) // (2 * pn) AS DOUBLE) / 10000 END
           AS previous_week_false_alarm_rate_7d,
       CASE WHEN pf > 0 AND pn > 0 THEN sign(num) * CAST((2 * abs(num) * 10000 + den) // (2 * den) AS DOUBLE) / 10000 END
           AS week_over_week_change,
       coalesce(pf > 0 AND pn > 0 AND 2 * abs(num) > den, false) AS is_week_over_week_change_gt_50pct
FROM changed
ORDER BY camera_id, alarm_date
