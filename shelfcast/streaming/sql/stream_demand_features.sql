SELECT id, date AS last_date, date + 28 AS target_date, demand AS lag_t28,
    if(count(demand) OVER d7 = 7, avg(demand) OVER d7, NULL) AS rolling_mean_t7,
    if(count(demand) OVER d7 = 7, stddev_samp(demand) OVER d7, NULL) AS rolling_std_t7,
    if(count(demand) OVER d30 = 30, avg(demand) OVER d30, NULL) AS rolling_mean_t30,
    if(count(demand) OVER d30 = 30, stddev_samp(demand) OVER d30, NULL) AS rolling_std_t30,
    if(count(demand) OVER d90 = 90, avg(demand) OVER d90, NULL) AS rolling_mean_t90,
    if(count(demand) OVER d90 = 90, stddev_samp(demand) OVER d90, NULL) AS rolling_std_t90,
    if(count(demand) OVER d180 = 180, avg(demand) OVER d180, NULL) AS rolling_mean_t180,
    if(count(demand) OVER d180 = 180, stddev_samp(demand) OVER d180, NULL) AS rolling_std_t180
FROM ${upsert_demand_feed}
WHERE id IN (SELECT id FROM ${_feed_winners})
WINDOW series AS (PARTITION BY id ORDER BY date),
    d7 AS (series ROWS 6 PRECEDING),
    d30 AS (series ROWS 29 PRECEDING),
    d90 AS (series ROWS 89 PRECEDING),
    d180 AS (series ROWS 179 PRECEDING)
QUALIFY date = max(date) OVER (PARTITION BY id)
