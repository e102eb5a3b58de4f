SELECT if(date <= max(date) OVER () - 28, 'train', 'test') AS set_name, * EXCLUDE (day)
FROM ${_filled_panel}
