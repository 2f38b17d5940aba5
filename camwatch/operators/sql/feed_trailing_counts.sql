-- Per feed row, same-camera rows at times in [t - 60 s, t).
WITH a AS (
    SELECT alarm_id, camera_id, epoch_us(CAST("timestamp" AS TIMESTAMPTZ)) AS us FROM alarm_feed
)
SELECT alarm_id, camera_id, make_timestamp(us) AS alarm_ts,
       count(*) OVER (PARTITION BY camera_id ORDER BY us RANGE BETWEEN 60000000 PRECEDING AND 1 PRECEDING)
           AS trailing_count
FROM a
