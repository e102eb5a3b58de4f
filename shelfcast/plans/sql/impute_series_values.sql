SELECT id, date, coalesce(demand, 0) AS demand,
    last_value(sell_price IGNORE NULLS) OVER so_far AS sell_price,
    (panel.demand IS NULL)::INT AS demand_missing,
    (panel.sell_price IS NULL)::INT AS price_missing,
    max(date) FILTER (panel.sell_price IS NOT NULL) OVER so_far AS price_date
FROM ${_panel} panel
WINDOW so_far AS (PARTITION BY id ORDER BY date)
