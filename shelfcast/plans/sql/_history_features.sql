-- The features of the rows in `history`, which the enclosing statement defines.
SELECT *,
    lag(demand, 28) OVER series AS lag_t28,
    lag(demand, 29) OVER series AS lag_t29,
    lag(demand, 30) OVER series AS lag_t30,
    if(count(demand) OVER d7 = 7, avg(demand) OVER d7, NULL) AS rolling_mean_t7,
    if(count(demand) OVER d7 = 7, stddev_samp(demand) OVER d7, NULL) AS rolling_std_t7,
    if(count(demand) OVER d30 = 30, avg(demand) OVER d30, NULL) AS rolling_mean_t30,
    if(count(demand) OVER d30 = 30, stddev_samp(demand) OVER d30, NULL) AS rolling_std_t30,
    if(count(demand) OVER d90 = 90, avg(demand) OVER d90, NULL) AS rolling_mean_t90,
    if(count(demand) OVER d90 = 90, stddev_samp(demand) OVER d90, NULL) AS rolling_std_t90,
    if(count(demand) OVER d180 = 180, avg(demand) OVER d180, NULL) AS rolling_mean_t180,
    if(count(demand) OVER d180 = 180, stddev_samp(demand) OVER d180, NULL) AS rolling_std_t180,
    1 - sell_price / nullif(lag(sell_price) OVER series, 0) AS price_change_t1,
    if(count(sell_price) OVER p365 = 365,
        1 - sell_price / nullif(max(sell_price) OVER p365, 0), NULL) AS price_change_t365,
    if(count(sell_price) OVER p7 = 7,
        stddev_samp(sell_price) OVER p7, NULL) AS rolling_price_std_t7,
    if(count(sell_price) OVER p30 = 30,
        stddev_samp(sell_price) OVER p30, NULL) AS rolling_price_std_t30,
    lag(demand * sell_price, 28) OVER series AS lag_revenue_t1,
    if(count(demand * sell_price) OVER r28 = 28,
        stddev_samp(demand * sell_price) OVER r28, NULL) AS rolling_revenue_std_t28,
    if(count(demand * sell_price) OVER r28 = 28,
        avg(demand * sell_price) OVER r28, NULL) AS rolling_revenue_mean_t28
FROM history
WINDOW series AS (PARTITION BY id ORDER BY date),
    d7 AS (series ROWS BETWEEN 34 PRECEDING AND 28 PRECEDING),
    d30 AS (series ROWS BETWEEN 57 PRECEDING AND 28 PRECEDING),
    d90 AS (series ROWS BETWEEN 117 PRECEDING AND 28 PRECEDING),
    d180 AS (series ROWS BETWEEN 207 PRECEDING AND 28 PRECEDING),
    p365 AS (series ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING),
    p7 AS (series ROWS 6 PRECEDING),
    p30 AS (series ROWS 29 PRECEDING),
    r28 AS (series ROWS BETWEEN 55 PRECEDING AND 28 PRECEDING)
