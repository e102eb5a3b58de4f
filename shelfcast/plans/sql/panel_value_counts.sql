SELECT column_name, value_text, count(*) AS n_rows,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text) AS value_rank
FROM demand_panel
    UNPIVOT (value_text FOR column_name IN (state_id, store_id, dept_id, item_id, event_name_1))
GROUP BY column_name, value_text
