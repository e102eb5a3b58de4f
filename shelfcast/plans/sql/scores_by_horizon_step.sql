WITH pairs AS (
    SELECT *, avg(error ** 2) OVER (PARTITION BY model_name ORDER BY horizon_step) AS mean_so_far
    FROM ${_pairs}
    WHERE horizon_step BETWEEN 1 AND 28)
SELECT model_name, horizon_step, count(*) AS n_pairs,
    avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse,
    rmse / nullif(max(demand)::BIGINT - min(demand), 0) AS nrmse,
    sqrt(any_value(mean_so_far)) AS cumulative_rmse
FROM pairs
GROUP BY model_name, horizon_step
