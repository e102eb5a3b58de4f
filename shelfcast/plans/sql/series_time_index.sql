SELECT id, date,
    dense_rank() OVER (ORDER BY id) - 1 AS series_index,
    dense_rank() OVER (ORDER BY item_id) - 1 AS item_index,
    dense_rank() OVER (ORDER BY store_id) - 1 AS store_index,
    (date - min(date) OVER (PARTITION BY id))::INT AS time_index,
    if(month(date) <= 6, 1, 2) AS half,
    quarter(date)::INT AS "quarter",
    (date - date_trunc('quarter', date)::DATE + 1)::INT AS day_of_quarter,
    dayofyear(date)::INT AS day_of_year
FROM ${_panel}
