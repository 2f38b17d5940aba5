-- Per customer, dispatch counts and continuous P50 / P95 of non-negative dispatch seconds, 2 decimals.
WITH t AS (
    SELECT s.customer_id, epoch_us(d.dispatched_at) - epoch_us(d.acknowledged_at) AS us
    FROM dispositions d JOIN alarms a ON a.alarm_id = d.alarm_id
    JOIN cameras c ON c.camera_id = a.camera_id JOIN sites s ON s.site_id = c.site_id
    WHERE d.dispatched_at IS NOT NULL
), names AS (
    SELECT customer_id, min(customer_name) AS customer_name FROM sites GROUP BY customer_id
)
SELECT t.customer_id, names.customer_name, count(*) AS dispatched_alarm_count,
       count(*) FILTER (WHERE us >= 0) AS valid_dispatch_count,
       count(*) FILTER (WHERE us < 0) AS invalid_negative_dispatch_count,
       CAST(round(CAST(quantile_cont(us, 0.5) FILTER (WHERE us >= 0) AS DECIMAL(38, 3)) / 1000000, 2) AS DOUBLE)
           AS p50_dispatch_seconds,
       CAST(round(CAST(quantile_cont(us, 0.95) FILTER (WHERE us >= 0) AS DECIMAL(38, 3)) / 1000000, 2) AS DOUBLE)
           AS p95_dispatch_seconds
FROM t JOIN names ON names.customer_id = t.customer_id
GROUP BY t.customer_id, names.customer_name
ORDER BY t.customer_id
