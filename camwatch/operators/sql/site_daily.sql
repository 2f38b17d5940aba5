-- Per site and date on its own clock: alarms, incidents that start then, outcomes and dispatches of the day's alarms.
WITH located AS (
    SELECT camera_id, site_id, customer_id, site_name,
        CASE WHEN timezone IN (SELECT name FROM pg_timezone_names()) THEN timezone ELSE 'UTC' END AS zone
    FROM cameras JOIN sites USING (site_id)
), gaps AS (
    SELECT camera_id, alarm_ts, alarm_ts - lag(alarm_ts) OVER (PARTITION BY camera_id ORDER BY alarm_ts) AS gap FROM alarms
), judged AS (
    SELECT alarm_id, count(*) FILTER (WHERE outcome = 'true_alarm') AS confirmed,
        count(*) FILTER (WHERE outcome = 'false_alarm') AS dismissed, count(dispatched_at) AS dispatched
    FROM dispositions GROUP BY alarm_id
), facts AS (
    SELECT camera_id, alarm_ts, 1 AS alarm, 0 AS incident, confirmed, dismissed, dispatched
    FROM (SELECT DISTINCT alarm_id, camera_id, alarm_ts FROM alarms) LEFT JOIN judged USING (alarm_id)
    UNION ALL
    SELECT camera_id, alarm_ts, 0, 1, 0, 0, 0 FROM gaps WHERE gap IS NULL OR gap > INTERVAL 60 SECONDS
)
SELECT site_id, CAST(timezone(zone, make_timestamptz(epoch_us(alarm_ts))) AS DATE) AS local_date, customer_id, site_name,
    CAST(sum(alarm) AS BIGINT) AS alarm_count, CAST(sum(incident) AS BIGINT) AS incident_count,
    CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS true_alarm_count,
    CAST(coalesce(sum(dismissed), 0) AS BIGINT) AS false_alarm_count,
    CAST(coalesce(sum(dispatched), 0) AS BIGINT) AS dispatch_count
FROM facts JOIN located USING (camera_id)
GROUP BY ALL
