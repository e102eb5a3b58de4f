-- Every known forecast beside its known demand.
SELECT *, predicted - demand AS error, (date - origin_date)::INT AS horizon_step
FROM (SELECT DISTINCT * FROM candidate_forecasts)
JOIN (SELECT DISTINCT * FROM demand_panel) USING (id, date)
WHERE predicted IS NOT NULL AND demand IS NOT NULL
