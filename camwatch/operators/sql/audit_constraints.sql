-- Violations of the relational schema's keys and rules, one row per table and constraint.
SELECT 'sites' AS table_name, 'primary_key' AS constraint_name, count(*) - count(DISTINCT site_id) AS violations FROM sites
UNION ALL SELECT 'sites', 'not_null', count(*) FILTER (WHERE site_id IS NULL OR customer_id IS NULL OR customer_name IS NULL OR site_name IS NULL OR region IS NULL OR timezone IS NULL) FROM sites
UNION ALL SELECT 'cameras', 'primary_key', count(*) - count(DISTINCT camera_id) FROM cameras
UNION ALL SELECT 'cameras', 'not_null', count(*) FILTER (WHERE camera_id IS NULL OR site_id IS NULL OR camera_name IS NULL OR status IS NULL OR installed_at IS NULL) FROM cameras
UNION ALL SELECT 'cameras', 'foreign_key', count(*) FROM cameras WHERE site_id NOT IN (SELECT site_id FROM sites WHERE site_id IS NOT NULL)
UNION ALL SELECT 'cameras', 'check_status', count(*) FILTER (WHERE status NOT IN ('active', 'inactive')) FROM cameras
UNION ALL SELECT 'alarms', 'primary_key', count(*) - count(DISTINCT alarm_id) FROM alarms
UNION ALL SELECT 'alarms', 'not_null', count(*) FILTER (WHERE alarm_id IS NULL OR camera_id IS NULL OR alarm_ts IS NULL OR alarm_type IS NULL) FROM alarms
UNION ALL SELECT 'alarms', 'foreign_key', count(*) FROM alarms WHERE camera_id NOT IN (SELECT camera_id FROM cameras WHERE camera_id IS NOT NULL)
UNION ALL SELECT 'dispositions', 'primary_key', count(*) - count(DISTINCT disposition_id) FROM dispositions
UNION ALL SELECT 'dispositions', 'not_null', count(*) FILTER (WHERE disposition_id IS NULL OR alarm_id IS NULL OR outcome IS NULL OR operator_id IS NULL OR acknowledged_at IS NULL) FROM dispositions
UNION ALL SELECT 'dispositions', 'foreign_key', count(*) FROM dispositions WHERE alarm_id NOT IN (SELECT alarm_id FROM alarms WHERE alarm_id IS NOT NULL)
UNION ALL SELECT 'dispositions', 'unique_alarm_id', count(*) - count(DISTINCT alarm_id) FROM dispositions
UNION ALL SELECT 'dispositions', 'check_outcome', count(*) FILTER (WHERE outcome NOT IN ('false_alarm', 'true_alarm', 'ignored')) FROM dispositions
UNION ALL SELECT 'model_predictions', 'primary_key', count(*) - count(DISTINCT prediction_id) FROM model_predictions
UNION ALL SELECT 'model_predictions', 'not_null', count(*) FILTER (WHERE prediction_id IS NULL OR alarm_id IS NULL OR predicted_class IS NULL OR confidence IS NULL OR model_version IS NULL OR predicted_at IS NULL) FROM model_predictions
UNION ALL SELECT 'model_predictions', 'foreign_key', count(*) FROM model_predictions WHERE alarm_id NOT IN (SELECT alarm_id FROM alarms WHERE alarm_id IS NOT NULL)
