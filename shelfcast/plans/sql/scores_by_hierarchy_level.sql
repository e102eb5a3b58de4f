WITH nodes AS (
    SELECT *, unnest(['total', 'state', 'store', 'category', 'department', 'item']) AS level_name,
        unnest(['all', state_id, store_id, cat_id, dept_id, item_id]) AS node
    FROM ${_pairs}),
days AS (
    SELECT model_name, level_name, node, date, sum(error) AS error, sum(demand) AS demand
    FROM nodes GROUP BY ALL)
SELECT model_name, level_name, node, count(*) AS n_days, sum(demand)::BIGINT AS demand_sum,
    sqrt(avg(error ** 2)) AS rmse, rmse / nullif(max(demand) - min(demand), 0) AS nrmse
FROM days
GROUP BY model_name, level_name, node
