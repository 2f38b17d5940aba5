-- Feed events numbered EVT-000001, ... in (camera_id, start) order.
WITH a AS (
    SELECT camera_id, epoch_us(CAST("timestamp" AS TIMESTAMPTZ)) AS us FROM alarm_feed
), g AS (
    SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w > 60000000 THEN 1 ELSE 0 END AS s
    FROM a WINDOW w AS (PARTITION BY camera_id ORDER BY us)
), starts AS (
    SELECT DISTINCT camera_id, us FROM g WHERE s = 1
)
SELECT printf('EVT-%06d', row_number() OVER (ORDER BY camera_id, us)) AS event_id,
       camera_id, make_timestamp(us) AS start
FROM starts
