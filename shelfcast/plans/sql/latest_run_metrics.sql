WITH logged AS (
    SELECT DISTINCT *, if(isfinite(metric_value), metric_value, NULL) AS value FROM run_metrics)
SELECT run_id, metric_name, status, count(*) OVER metric AS n_logged,
    step AS last_step, value AS final_value,
    min(value) OVER metric AS min_value, max(value) OVER metric AS max_value
FROM logged LEFT JOIN training_runs USING (run_id)
WINDOW metric AS (PARTITION BY run_id, metric_name)
QUALIFY row_number() OVER (metric ORDER BY step DESC NULLS LAST, logged_at DESC, log_id DESC) = 1
