WITH fates AS (
    SELECT id, date,
        CASE
            WHEN row_number() OVER series <= 365 THEN 'warm_up'
            WHEN sell_price IS NULL OR count(sell_price) OVER past_year < 365
                OR lag(sell_price) OVER series = 0 OR max(sell_price) OVER past_year = 0
                THEN 'price'
            WHEN demand IS NULL OR count(demand) OVER longest < 180 THEN 'demand'
            ELSE 'kept'
        END AS fate
    FROM ${_panel}
    WINDOW series AS (PARTITION BY id ORDER BY date),
        past_year AS (series ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING),
        longest AS (series ROWS BETWEEN 207 PRECEDING AND 28 PRECEDING))
SELECT id, count(*) AS n_rows,
    count(*) FILTER (fate = 'warm_up') AS n_warm_up,
    count(*) FILTER (fate = 'price') AS n_price,
    count(*) FILTER (fate = 'demand') AS n_demand,
    count(*) FILTER (fate = 'kept') AS n_kept,
    min(date) FILTER (fate = 'kept') AS first_kept_date
FROM fates
GROUP BY id
