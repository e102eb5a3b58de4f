-- The panel without repeats. `age` is the number of days before its latest date.
SELECT *, max(date) OVER () AS latest, max(date) OVER () - date AS age
FROM (SELECT DISTINCT * FROM demand_panel)
