WITH history AS ${_panel}
SELECT id, date, COLUMNS('revenue') FROM ${_history_features}
