WITH sold AS (SELECT count(*) - 6 AS n_days FROM (DESCRIBE sales_wide)),
days AS (
    SELECT id, store_id, item_id, unnest(range(1, (SELECT n_days + 29 FROM sold))) AS day_no
    FROM sales_wide),
-- The day number stands in for the date, which the calendar may lack.
history AS (
    SELECT days.id, day_no AS date, calendar.date AS calendar_date, demand, sell_price
    FROM days
    LEFT JOIN (SELECT id, day, demand FROM ${_cells}) cells
        ON cells.id = days.id AND cells.day = 'd_' || day_no
    LEFT JOIN retail_calendar calendar ON d = 'd_' || day_no
    LEFT JOIN (SELECT DISTINCT * FROM sell_prices) USING (store_id, item_id, wm_yr_wk))
SELECT id, 'd_' || date AS day, calendar_date AS date, * EXCLUDE (id, date, calendar_date, demand)
FROM ${_history_features} features
WHERE features.date > (SELECT n_days FROM sold)
