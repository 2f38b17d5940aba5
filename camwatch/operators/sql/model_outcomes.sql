-- Predictions per model version, class and tenth of confidence, with the outcomes of their alarms.
WITH banded AS (
    SELECT *, least(floor(confidence * 10), 9)::BIGINT AS confidence_band FROM model_predictions
), pairs AS (
    SELECT model_version, predicted_class, confidence_band,
        count(*) FILTER (WHERE outcome = 'true_alarm') AS t, count(*) FILTER (WHERE outcome = 'false_alarm') AS f
    FROM banded LEFT JOIN dispositions USING (alarm_id) GROUP BY ALL
)
SELECT model_version, predicted_class, confidence_band, n AS prediction_count, t AS true_alarm_count,
    f AS false_alarm_count,
    CASE WHEN t + f > 0 THEN ((20000 * t + t + f) // (2 * (t + f))) / 10000 END AS true_alarm_share
FROM pairs JOIN (SELECT model_version, predicted_class, confidence_band, count(*) AS n FROM banded GROUP BY ALL)
    USING (model_version, predicted_class, confidence_band)
