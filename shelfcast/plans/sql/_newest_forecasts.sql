SELECT DISTINCT * FROM candidate_forecasts
WHERE origin_date = (SELECT max(origin_date) FROM candidate_forecasts)
