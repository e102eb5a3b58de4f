SELECT coming.id, coming.date, horizon_step,
    arg_max(demand, panel.date)::DOUBLE AS predicted, max(panel.date) AS source_date
FROM ${_coming_days} coming
LEFT JOIN demand_panel panel
    ON panel.id = coming.id AND isodow(panel.date) = isodow(coming.date) AND demand IS NOT NULL
GROUP BY ALL
