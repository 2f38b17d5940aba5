-- Per alarm row, same-camera alarm rows at times in [t - 60 s, t).
SELECT alarm_id, camera_id, make_timestamp(epoch_us(alarm_ts)) AS alarm_ts,
       count(*) OVER (PARTITION BY camera_id ORDER BY epoch_us(alarm_ts)
                      RANGE BETWEEN 60000000 PRECEDING AND 1 PRECEDING) AS trailing_count
FROM alarms
