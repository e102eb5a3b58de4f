WITH cells AS (
    SELECT 'sales_wide' AS table_name, day AS column_name, demand::DOUBLE AS value FROM ${_cells}
    UNION ALL
    SELECT 'retail_calendar', name, value FROM retail_calendar UNPIVOT INCLUDE NULLS (
        value FOR name IN (wm_yr_wk, wday, month, year, snap_ca, snap_tx, snap_wi))
    UNION ALL
    SELECT 'sell_prices', name, value
    FROM sell_prices UNPIVOT INCLUDE NULLS (value FOR name IN (wm_yr_wk, sell_price))),
described AS (
    SELECT 'sales_wide' AS table_name, * FROM (DESCRIBE sales_wide)
    UNION ALL SELECT 'retail_calendar', * FROM (DESCRIBE retail_calendar)
    UNION ALL SELECT 'sell_prices', * FROM (DESCRIBE sell_prices))
SELECT table_name, column_name, min(value) AS min_value, max(value) AS max_value,
    CASE
        WHEN column_name = 'sell_price' THEN CASE
            WHEN max(abs(value)) < 65504 THEN 'float16'
            WHEN max(abs(value)) < 3.4028234663852886e38 THEN 'float32'
            ELSE 'float64' END
        WHEN min(value) > -128 AND max(value) < 127 THEN 'int8'
        WHEN min(value) > -32768 AND max(value) < 32767 THEN 'int16'
        WHEN min(value) > -2147483648 AND max(value) < 2147483647 THEN 'int32'
        ELSE 'int64'
    END AS narrow_type
FROM described LEFT JOIN cells USING (table_name, column_name)
WHERE column_type IN ('INTEGER', 'BIGINT', 'DOUBLE')
GROUP BY table_name, column_name
