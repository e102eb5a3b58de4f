SELECT model_name, id, count(*) AS n_pairs, sum(demand)::BIGINT AS demand_sum,
    avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse,
    rmse / nullif(max(demand)::BIGINT - min(demand), 0) AS nrmse
FROM ${_pairs}
GROUP BY model_name, id
