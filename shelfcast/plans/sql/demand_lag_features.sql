WITH history AS ${_panel}
SELECT id, date, demand, lag_t28, lag_t29, lag_t30 FROM ${_history_features}
