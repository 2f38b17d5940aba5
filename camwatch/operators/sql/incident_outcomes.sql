-- Events of each camera (gaps of up to 60 s) with their site and the outcomes of their alarms.
WITH gaps AS (
    SELECT *, alarm_ts - lag(alarm_ts) OVER (PARTITION BY camera_id ORDER BY alarm_ts) AS gap FROM alarms
), numbered AS (
    SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > INTERVAL 60 SECONDS)
        OVER (PARTITION BY camera_id ORDER BY alarm_ts RANGE UNBOUNDED PRECEDING) AS n
    FROM gaps
), events AS (
    SELECT camera_id, n, min(alarm_ts) AS start, max(alarm_ts) AS "end", count(*) AS alarm_count
    FROM numbered GROUP BY camera_id, n
), outcomes AS (
    SELECT camera_id, n, count(*) AS dispositions, count(*) FILTER (WHERE outcome = 'true_alarm') AS real,
        count(*) FILTER (WHERE outcome = 'false_alarm') AS false, min(acknowledged_at) AS acknowledged,
        min(dispatched_at) AS dispatched
    FROM (SELECT DISTINCT camera_id, n, alarm_id FROM numbered) JOIN dispositions USING (alarm_id)
    GROUP BY camera_id, n
)
SELECT e.camera_id, e.start, e."end", s.site_id, s.customer_id, e.alarm_count,
    coalesce(o.dispositions, 0) AS disposition_count, coalesce(o.real, 0) AS true_alarm_count,
    coalesce(o.false, 0) AS false_alarm_count, coalesce(o.real, 0) > 0 AS is_confirmed,
    o.acknowledged AS first_acknowledged_at, o.dispatched AS first_dispatched_at
FROM events e
LEFT JOIN outcomes o ON o.camera_id = e.camera_id AND o.n = e.n
LEFT JOIN cameras c ON c.camera_id = e.camera_id
LEFT JOIN sites s ON s.site_id = c.site_id
