WITH sides AS (
    (SELECT 'head' AS side, * FROM ${_panel} ORDER BY date, id LIMIT 5)
    UNION ALL
    (SELECT 'tail', * FROM ${_panel} ORDER BY date DESC, id DESC LIMIT 5))
SELECT side, row_number() OVER (PARTITION BY side ORDER BY date, id)::INT AS row_no,
    id, date, demand, sell_price
FROM sides
