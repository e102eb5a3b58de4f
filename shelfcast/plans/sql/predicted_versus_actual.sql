SELECT model_name, demand, count(*) AS n_pairs,
    count(*) FILTER (predicted > demand) AS n_over,
    count(*) FILTER (predicted < demand) AS n_under,
    min(predicted) AS min_predicted, avg(predicted) AS mean_predicted,
    median(predicted) AS median_predicted, max(predicted) AS max_predicted
FROM ${_pairs}
GROUP BY model_name, demand
