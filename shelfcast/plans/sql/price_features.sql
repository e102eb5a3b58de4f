WITH history AS ${_panel}
SELECT id, date, COLUMNS('price') FROM ${_history_features}
