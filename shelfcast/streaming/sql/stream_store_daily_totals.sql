SELECT store_id, date, count(*) AS n_series, count(*) - count(demand) AS n_uncounted,
    coalesce(sum(demand), 0)::BIGINT AS units,
    round(coalesce(sum(demand * sell_price), 0), 4) AS revenue
FROM ${_feed_winners}
WHERE store_id IS NOT NULL
GROUP BY store_id, date
