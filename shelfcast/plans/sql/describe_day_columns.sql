SELECT day, count(demand) AS n_values, avg(demand) AS mean_units, stddev_samp(demand) AS std_units,
    min(demand) AS min_units,
    quantile_cont(demand::DOUBLE, 0.25) AS p25,
    quantile_cont(demand::DOUBLE, 0.5) AS p50,
    quantile_cont(demand::DOUBLE, 0.75) AS p75,
    max(demand) AS max_units
FROM ${_cells}
GROUP BY day
