WITH stored AS (SELECT id, count(*) AS n_stored FROM demand_panel GROUP BY id)
SELECT id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_dates,
    n_stored - count(*) AS n_repeats,
    max(date) - min(date) + 1 - count(*) AS n_missing_days,
    count(*) - count(demand) AS n_null_demand,
    count(*) FILTER (demand < 0) AS n_negative_demand,
    count(*) - count(sell_price) AS n_null_price,
    CASE
        WHEN n_stored > count(*) THEN 'repeated_days'
        WHEN count(demand) FILTER (age >= 28) < 85 THEN 'too_short'
        ELSE 'ok'
    END AS verdict
FROM ${_panel} JOIN stored USING (id)
GROUP BY id, n_stored
