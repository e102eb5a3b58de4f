WITH history AS (
    SELECT *, row_number() OVER (PARTITION BY fold, id ORDER BY date DESC) AS recency
    FROM ${fold_fitting_rows}),
levels AS (
    SELECT fold, id, arg_max(demand, date)::DOUBLE AS naive, avg(demand) AS average,
        avg(demand) FILTER (recency <= 28) AS moving_average
    FROM history GROUP BY ALL),
weekdays AS (
    SELECT fold, id, isodow(date) AS weekday, arg_max(demand, date)::DOUBLE AS seasonal_naive
    FROM history GROUP BY ALL),
forecasts AS (
    SELECT * FROM (SELECT *, isodow(date) AS weekday FROM ${rolling_origin_folds})
    LEFT JOIN levels USING (fold, id)
    LEFT JOIN weekdays USING (fold, id, weekday)),
scores AS (
    SELECT method, fold, count(*) AS n_rows,
        sqrt(avg((coalesce(predicted, 0) - demand) ** 2)) AS rmse,
        rmse / nullif(max(demand)::BIGINT - min(demand), 0) AS nrmse
    FROM forecasts UNPIVOT INCLUDE NULLS (
        predicted FOR method IN (naive, seasonal_naive, moving_average, average))
    GROUP BY method, fold),
means AS (SELECT *, avg(nrmse) OVER (PARTITION BY method) AS mean_nrmse FROM scores)
SELECT *, dense_rank() OVER (ORDER BY round(mean_nrmse, 9) NULLS LAST, method)::INT AS method_rank
FROM means
