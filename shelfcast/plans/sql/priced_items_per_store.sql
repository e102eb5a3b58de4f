SELECT store_id, count(DISTINCT item_id) AS n_items, count(DISTINCT wm_yr_wk) AS n_weeks,
    count(*) AS n_prices, min(sell_price) AS min_price, max(sell_price) AS max_price
FROM (SELECT DISTINCT * FROM sell_prices)
WHERE contains(store_id, 'TX') AND item_id IN (SELECT item_id FROM sales_wide)
GROUP BY store_id
