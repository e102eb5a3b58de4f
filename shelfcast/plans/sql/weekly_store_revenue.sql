SELECT store_id, dept_id, wm_yr_wk,
    coalesce(sum(demand), 0)::BIGINT AS units,
    round(coalesce(sum(demand * sell_price), 0), 4) AS revenue,
    coalesce(sum(demand) FILTER (sell_price IS NULL), 0)::BIGINT AS unpriced_units
FROM ${prepare_full_panel}
WHERE wm_yr_wk IS NOT NULL
GROUP BY ALL
