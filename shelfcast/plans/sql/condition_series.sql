WITH days AS (
    SELECT id, date, demand, sell_price, coalesce(event_type_1, 'no_event') AS event
    FROM ${fill_series_gaps}
    LEFT JOIN (SELECT DISTINCT id, date, event_type_1 FROM demand_panel) USING (id, date)
    WHERE id IN (SELECT id FROM ${drop_short_series})),
codes AS (
    SELECT event, (row_number() OVER (ORDER BY event) - 1)::INT AS code
    FROM days
    WHERE date <= (SELECT max(date) - 28 FROM demand_panel)
    GROUP BY event),
coded AS (
    SELECT *, coalesce(code, -1) AS event_code, (SELECT count(*) FROM codes) AS n_codes
    FROM days LEFT JOIN codes USING (event))
SELECT id, date, coalesce(demand, 0) AS demand,
    last_value(sell_price IGNORE NULLS) OVER so_far AS sell_price,
    (coded.demand IS NULL)::INT AS demand_missing,
    (coded.sell_price IS NULL)::INT AS price_missing,
    dense_rank() OVER (ORDER BY id) - 1 AS series_index,
    (row_number() OVER so_far - 1)::INT AS time_index,
    (isodow(date) - 1)::INT AS day_of_week,
    event_code,
    [(slot = event_code)::INT FOR slot IN range(n_codes)] AS event_one_hot
FROM coded
WINDOW so_far AS (PARTITION BY id ORDER BY date)
