-- One row summarising an event-grouping run over the feed.
WITH a AS (
    SELECT camera_id, epoch_us(CAST("timestamp" AS TIMESTAMPTZ)) AS us FROM alarm_feed
), g AS (
    SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w > 60000000 THEN 1 ELSE 0 END AS s
    FROM a WINDOW w AS (PARTITION BY camera_id ORDER BY us)
), starts AS (
    SELECT DISTINCT camera_id, us FROM g WHERE s = 1
), anchor AS (
    SELECT max(us) AS a FROM a
), counts AS (
    SELECT camera_id,
           count(*) FILTER (WHERE us < a - 7 * 86400000000) AS p,
           count(*) FILTER (WHERE us >= a - 7 * 86400000000) AS r
    FROM starts, anchor WHERE us >= a - 37 * 86400000000 AND us <= a GROUP BY camera_id
), flagged AS (
    SELECT * FROM counts
    WHERE (p = 0 AND r >= 5)
       OR (p > 0 AND (p >= 5 OR r >= 5)
           AND ((r / 7.0::DOUBLE) / (p / 30.0::DOUBLE) >= 2 OR (r / 7.0::DOUBLE) / (p / 30.0::DOUBLE) <= 0.5))
)
SELECT (SELECT count(*) FROM a) AS alarms_read,
       (SELECT count(*) FROM starts) AS events_written,
       (SELECT count(*) FROM flagged) AS anomalies_written,
       (SELECT CASE WHEN a IS NULL THEN NULL WHEN a % 1000000 = 0
                    THEN strftime(make_timestamp(a), '%Y-%m-%dT%H:%M:%SZ')
                    ELSE strftime(make_timestamp(a), '%Y-%m-%dT%H:%M:%S.%fZ') END FROM anchor) AS max_timestamp_utc
