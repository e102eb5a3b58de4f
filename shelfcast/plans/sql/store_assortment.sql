SELECT state_id, store_id, count(DISTINCT item_id) AS n_items, count(DISTINCT dept_id) AS n_depts,
    list_sort(list(DISTINCT dept_id)) AS depts,
    count(*) OVER (PARTITION BY state_id) AS state_stores,
    sum(count(*)) OVER (PARTITION BY state_id)::BIGINT AS state_series
FROM sales_wide
GROUP BY state_id, store_id
