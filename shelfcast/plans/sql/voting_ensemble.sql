WITH weights AS (
    SELECT model_name, 1 / greatest(sqrt(avg(error ** 2)), 1e-9) AS weight
    FROM ${_pairs}
    WHERE date <= (SELECT max(origin_date) FROM candidate_forecasts)
    GROUP BY model_name)
SELECT id, date, count(*)::INT AS n_models, sum(weight * predicted) / sum(weight) AS predicted
FROM ${_newest_forecasts} JOIN weights USING (model_name)
WHERE predicted IS NOT NULL
GROUP BY id, date
