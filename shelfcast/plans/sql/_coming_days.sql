-- The 28 days after the panel, for every series.
SELECT id, step::INT AS horizon_step, (SELECT max(date) FROM demand_panel) + step::INT AS date
FROM (SELECT id, unnest(range(1, 29)) AS step FROM demand_panel GROUP BY id)
