SELECT column_name, value_text,
    row_number() OVER (PARTITION BY column_name ORDER BY value_text) - 1 AS code,
    count(*) AS n_rows
FROM ${_filled_panel} UNPIVOT (value_text FOR column_name IN (COLUMNS('id$|^day$|^event_')))
GROUP BY column_name, value_text
