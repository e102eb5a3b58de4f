WITH grid AS (
    SELECT id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM demand_panel GROUP BY id)
SELECT id, date,
    last_value(item_id IGNORE NULLS) OVER so_far AS item_id,
    last_value(store_id IGNORE NULLS) OVER so_far AS store_id,
    demand, sell_price, day IS NULL AS is_added
FROM grid LEFT JOIN ${_panel} USING (id, date)
WINDOW so_far AS (PARTITION BY id ORDER BY date)
