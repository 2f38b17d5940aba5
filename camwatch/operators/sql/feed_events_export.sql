-- The events file: numbered feed events with ISO UTC times and comma-joined types.
WITH a AS (
    SELECT camera_id, alarm_type, epoch_us(CAST("timestamp" AS TIMESTAMPTZ)) AS us FROM alarm_feed
), g AS (
    SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w > 60000000 THEN 1 ELSE 0 END AS s
    FROM a WINDOW w AS (PARTITION BY camera_id ORDER BY us)
), e AS (
    SELECT *, sum(s) OVER (PARTITION BY camera_id ORDER BY us, s DESC ROWS UNBOUNDED PRECEDING) AS k FROM g
), ev AS (
    SELECT camera_id, min(us) AS lo, max(us) AS hi, count(*) AS alarm_count,
           array_to_string(list_sort(list_distinct(list(alarm_type))), ',') AS alarm_types
    FROM e GROUP BY camera_id, k
)
SELECT printf('EVT-%06d', row_number() OVER (ORDER BY camera_id, lo)) AS event_id, camera_id,
       CASE WHEN lo % 1000000 = 0 THEN strftime(make_timestamp(lo), '%Y-%m-%dT%H:%M:%SZ')
            ELSE strftime(make_timestamp(lo), '%Y-%m-%dT%H:%M:%S.%fZ') END AS start,
       CASE WHEN hi % 1000000 = 0 THEN strftime(make_timestamp(hi), '%Y-%m-%dT%H:%M:%SZ')
            ELSE strftime(make_timestamp(hi), '%Y-%m-%dT%H:%M:%S.%fZ') END AS "end",
       alarm_count, alarm_types
FROM ev
