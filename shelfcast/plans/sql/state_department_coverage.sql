WITH states AS (SELECT state_id, count(DISTINCT store_id) AS n_stores FROM sales_wide GROUP BY ALL)
SELECT state_id, dept_id, n_stores, count(DISTINCT item_id) AS n_items,
    n_stores * n_items AS possible_series, count(*) AS n_series,
    n_series / possible_series AS coverage
FROM sales_wide JOIN states USING (state_id)
GROUP BY state_id, dept_id, n_stores
