WITH ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY model_name ORDER BY predicted)
            + (count(*) OVER (PARTITION BY model_name, predicted) - 1) / 2 AS predicted_rank,
        rank() OVER (PARTITION BY model_name ORDER BY demand)
            + (count(*) OVER (PARTITION BY model_name, demand) - 1) / 2 AS demand_rank
    FROM ${_pairs})
SELECT model_name, count(*) AS n_pairs, avg(abs(error)) AS mae, median(abs(error)) AS median_ae,
    sqrt(avg(error ** 2)) AS rmse,
    rmse / nullif(max(demand)::BIGINT - min(demand), 0) AS nrmse,
    100 * avg(abs(error / nullif(demand, 0))) AS mape,
    1 - avg(error ** 2) / nullif(var_pop(demand), 0) AS r2,
    1 - var_pop(error) / nullif(var_pop(demand), 0) AS explained_variance,
    sqrt(avg((ln(1 + greatest(predicted, 0)) - ln(1.0 + greatest(demand, 0))) ** 2)) AS rmsle,
    nullif(corr(predicted_rank, demand_rank), 'NaN') AS spearman
FROM ranked
GROUP BY model_name
