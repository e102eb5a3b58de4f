WITH lines AS (
    SELECT id, count(*) AS n_history,
        if(min(demand) = max(demand), 0, regr_slope(demand, -age)) AS slope,
        if(min(demand) = max(demand), min(demand), regr_intercept(demand, -age)) AS intercept
    FROM ${_panel}
    WHERE demand IS NOT NULL
    GROUP BY id)
SELECT id, date, n_history, slope, intercept, intercept + slope * horizon_step AS predicted
FROM ${_coming_days} JOIN lines USING (id)
