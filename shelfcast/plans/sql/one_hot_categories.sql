WITH cells AS (
    SELECT id, date, unnest([1, 2, 3, 4]) AS column_no,
        unnest([dept_id, store_id, event_name_1, event_type_1]) AS value
    FROM ${_filled_panel}),
slots AS (
    SELECT column_no, value, (row_number() OVER (ORDER BY column_no, value) - 1)::INT AS slot
    FROM cells
    WHERE date <= (SELECT max(date) - 28 FROM demand_panel)
    GROUP BY column_no, value)
SELECT id, date, coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots,
    (4 - count(slot))::INT AS n_unseen, (SELECT count(*) FROM slots)::INT AS n_slots
FROM cells LEFT JOIN slots USING (column_no, value)
GROUP BY id, date
