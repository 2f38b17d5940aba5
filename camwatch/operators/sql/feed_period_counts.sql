-- Per camera, feed events starting in the prior 30 days and the recent 7 days before the latest alarm.
WITH a AS (
    SELECT camera_id, epoch_us(CAST("timestamp" AS TIMESTAMPTZ)) AS us FROM alarm_feed
), g AS (
    SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w > 60000000 THEN 1 ELSE 0 END AS s
    FROM a WINDOW w AS (PARTITION BY camera_id ORDER BY us)
), starts AS (
    SELECT DISTINCT camera_id, us FROM g WHERE s = 1
), anchor AS (
    SELECT max(us) AS a FROM a
)
SELECT camera_id,
       count(*) FILTER (WHERE us < a - 7 * 86400000000) AS prior_30d_events,
       count(*) FILTER (WHERE us >= a - 7 * 86400000000) AS recent_7d_events
FROM starts, anchor
WHERE us >= a - 37 * 86400000000 AND us <= a
GROUP BY camera_id
ORDER BY camera_id
