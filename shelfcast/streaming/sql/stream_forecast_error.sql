SELECT model_name, date, count(*) AS n_pairs,
    avg(abs(predicted - demand)) AS mae, sqrt(avg((predicted - demand) ** 2)) AS rmse,
    rmse / nullif(max(demand)::BIGINT - min(demand), 0) AS nrmse
FROM ${_feed_winners} JOIN (SELECT DISTINCT * FROM candidate_forecasts) USING (id, date)
WHERE demand IS NOT NULL AND predicted IS NOT NULL
GROUP BY model_name, date
