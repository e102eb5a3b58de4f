-- The completed runs whose last logged score is finite.
WITH last_score AS (
    SELECT run_id, metric_value AS nrmse FROM run_metrics
    WHERE metric_name IN ('NRMSE', 'normalized_root_mean_squared_error')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, log_id DESC) = 1)
SELECT * FROM training_runs JOIN last_score USING (run_id)
WHERE status = 'Completed' AND isfinite(nrmse)
