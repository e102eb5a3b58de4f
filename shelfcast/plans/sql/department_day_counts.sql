SELECT state_id, store_id, cat_id, dept_id, column_name,
    count(value) AS n_non_null, count(*) AS n_series
FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_wide)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (id, item_id, COLUMNS('^d_\d+$')))
GROUP BY ALL
