SELECT id, date, demand, count(demand) FILTER (age >= 28) OVER (PARTITION BY id) AS n_history
FROM ${_panel}
QUALIFY n_history >= 85
