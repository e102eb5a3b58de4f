SELECT * EXCLUDE (snap_ca, snap_wi)
    REPLACE (if(contains(store_id, 'TX'), sell_price, NULL) AS sell_price)
FROM ${prepare_full_panel}
WHERE state_id = 'TX' AND item_id IN (
    SELECT DISTINCT item_id FROM sales_wide
    WHERE state_id = 'TX' AND dept_id = 'HOBBIES_2'
    ORDER BY item_id LIMIT 10)
