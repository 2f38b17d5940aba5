-- Per UTC hour in which an alarm waits for its first acknowledgement: arrivals, most waiting at once, mean waiting.
WITH waits AS (
    SELECT alarm_id, min(alarm_ts) AS since, min(acknowledged_at) AS until
    FROM alarms JOIN dispositions USING (alarm_id)
    GROUP BY alarm_id HAVING min(acknowledged_at) > min(alarm_ts)
), hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(since)), max(until), INTERVAL 1 HOUR)) AS hour_start FROM waits
), instants AS (
    SELECT hour_start AS t FROM hours UNION SELECT since FROM waits
), levels AS (
    SELECT t, count(*) AS waiting FROM instants JOIN waits ON since <= t AND until > t GROUP BY t
), peaks AS (
    SELECT date_trunc('hour', t) AS hour_start, max(waiting) AS peak_waiting FROM levels GROUP BY 1
), waited AS (
    SELECT hour_start, count(*) FILTER (WHERE since >= hour_start) AS arrived_count,
        sum(epoch_us(least(until, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(since, hour_start))) AS us
    FROM hours JOIN waits ON since < hour_start + INTERVAL 1 HOUR AND until > hour_start
    GROUP BY hour_start
)
SELECT hour_start, arrived_count, peak_waiting, us / 3600000000.0::DOUBLE AS mean_waiting
FROM waited JOIN peaks USING (hour_start)
