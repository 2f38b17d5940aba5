-- Feed alarms chained into per-camera events with T = 60 s.
WITH a AS (
    SELECT camera_id, alarm_type, epoch_us(CAST("timestamp" AS TIMESTAMPTZ)) AS us FROM alarm_feed
), g AS (
    SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w > 60000000 THEN 1 ELSE 0 END AS s
    FROM a WINDOW w AS (PARTITION BY camera_id ORDER BY us)
), e AS (
    SELECT *, sum(s) OVER (PARTITION BY camera_id ORDER BY us, s DESC ROWS UNBOUNDED PRECEDING) AS k FROM g
)
SELECT camera_id, make_timestamp(min(us)) AS start, make_timestamp(max(us)) AS "end",
       count(*) AS alarm_count, list_sort(list_distinct(list(alarm_type))) AS alarm_types
FROM e GROUP BY camera_id, k
