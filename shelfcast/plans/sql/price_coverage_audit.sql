WITH weeks AS (
    SELECT id, wm_yr_wk, count(*) FILTER (demand > 0) > 0 AS sold, count(sell_price) > 0 AS priced,
        sum(demand) FILTER (demand > 0) AS units, min(date) AS first_date
    FROM ${prepare_full_panel}
    WHERE wm_yr_wk IS NOT NULL
    GROUP BY ALL)
SELECT id, count(wm_yr_wk) AS n_weeks,
    count(*) FILTER (priced) AS n_priced,
    count(*) FILTER (sold AND NOT priced) AS n_sold_unpriced,
    count(*) FILTER (priced AND NOT sold) AS n_priced_unsold,
    coalesce(sum(units) FILTER (NOT priced), 0)::BIGINT AS unpriced_units,
    min(first_date) FILTER (priced) AS first_priced_date
FROM (SELECT id FROM sales_wide) LEFT JOIN weeks USING (id)
GROUP BY id
