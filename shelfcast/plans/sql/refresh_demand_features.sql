WITH history AS (SELECT id, date, demand, sell_price FROM ${upsert_demand_feed})
SELECT * FROM ${_history_features} features
WHERE date >= (SELECT min(date) FROM demand_feed WHERE demand_feed.id = features.id)
