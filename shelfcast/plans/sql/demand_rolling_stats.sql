WITH history AS ${_panel}
SELECT id, date, COLUMNS('^rolling_(mean|std)_') FROM ${_history_features}
