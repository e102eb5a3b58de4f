WITH logged AS (
    SELECT run_id, step, metric_value AS rmse FROM run_metrics
    WHERE metric_name = 'valid_rmse' AND step IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at DESC, log_id DESC) = 1),
curves AS (
    SELECT *, arg_min(step, (rmse, step)) OVER (PARTITION BY run_id ORDER BY step) AS best_so_far
    FROM logged WHERE isfinite(rmse)),
stops AS (
    SELECT *, min(step) FILTER (step >= best_so_far + 125) OVER (PARTITION BY run_id) AS stop_step
    FROM curves)
SELECT run_id, count(*) AS n_steps, stop_step,
    arg_min(step, (rmse, step)) FILTER (stop_step IS NULL OR step <= stop_step) AS best_step,
    min(rmse) FILTER (stop_step IS NULL OR step <= stop_step) AS best_rmse,
    max(step) AS last_step, arg_max(rmse, step) AS last_rmse
FROM stops
GROUP BY run_id, stop_step
