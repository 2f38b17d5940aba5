-- Cameras whose recent event rate newly appeared, doubled or halved against the prior 30 days.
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
    FROM starts, anchor
    WHERE us >= a - 37 * 86400000000 AND us <= a
    GROUP BY camera_id
), rated AS (
    SELECT camera_id, p, r, p / 30.0::DOUBLE AS pr, r / 7.0::DOUBLE AS rr,
           CASE WHEN p > 0 THEN (r / 7.0::DOUBLE) / (p / 30.0::DOUBLE) END AS ratio
    FROM counts
), flagged AS (
    SELECT *, CASE
        WHEN p = 0 AND r >= 5 THEN 'new_spike'
        WHEN p > 0 AND (p >= 5 OR r >= 5) AND ratio >= 2 THEN 'recent_rate_at_least_2x_prior'
        WHEN p > 0 AND (p >= 5 OR r >= 5) AND ratio <= 0.5 THEN 'recent_rate_at_most_half_prior'
    END AS reason
    FROM rated
)
SELECT camera_id, p AS prior_30d_events, r AS recent_7d_events, pr AS prior_daily_rate,
       rr AS recent_daily_rate, ratio AS rate_ratio, reason
FROM flagged WHERE reason IS NOT NULL ORDER BY camera_id
