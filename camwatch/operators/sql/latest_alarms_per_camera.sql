-- The 20 newest stored alarms of every camera, ranked newest first.
SELECT alarm_id, camera_id, event_ts AT TIME ZONE 'UTC' AS event_ts, alarm_type, metadata,
       row_number() OVER (PARTITION BY camera_id ORDER BY event_ts DESC, alarm_id DESC) AS recency_rank
FROM alarm_store
QUALIFY recency_rank <= 20
