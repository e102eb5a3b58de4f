SELECT id, item_id, dept_id, cat_id, store_id, state_id, day, demand, date, wm_yr_wk,
    event_name_1, event_type_1, event_name_2, event_type_2, snap_ca, snap_tx, snap_wi, sell_price
FROM ${_cells}
LEFT JOIN retail_calendar ON d = day
LEFT JOIN (SELECT DISTINCT * FROM sell_prices) USING (store_id, item_id, wm_yr_wk)
