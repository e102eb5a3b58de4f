WITH newest AS ${_newest_forecasts},
competitors AS (
    SELECT id, model_name, sqrt(avg(error ** 2)) AS past_rmse
    FROM ${_pairs} SEMI JOIN (FROM newest WHERE predicted IS NOT NULL) USING (id, model_name)
    WHERE date <= (SELECT max(origin_date) FROM newest)
    GROUP BY id, model_name),
winners AS (
    SELECT * FROM competitors
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(past_rmse, 9), model_name) = 1)
SELECT id, date, model_name, predicted, past_rmse FROM newest JOIN winners USING (id, model_name)
