WITH history AS ${_filled_panel}
SELECT * EXCLUDE (lag_revenue_t1, rolling_revenue_std_t28, rolling_revenue_mean_t28),
    day(date)::INT AS day_of_month,
    (isodow(date) - 1)::INT AS day_of_week,
    week(date)::INT AS "week",
    month(date)::INT AS "month",
    year(date)::INT AS "year",
    (day(date) = 1)::INT AS is_month_start,
    (day(date + 1) = 1)::INT AS is_month_end,
    (isodow(date) >= 6)::INT AS is_weekend,
    lag_revenue_t1, rolling_revenue_std_t28, rolling_revenue_mean_t28
FROM ${_history_features}
WHERE COLUMNS(*) IS NOT NULL
