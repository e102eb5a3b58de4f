SELECT id, date,
    if(feed_id IS NULL, panel.demand, feed.demand) AS demand,
    if(feed_id IS NULL, panel.sell_price, feed.sell_price) AS sell_price,
    CASE WHEN feed_id IS NULL THEN 'kept' WHEN day IS NULL THEN 'inserted' ELSE 'updated' END
        AS outcome,
    feed_id
FROM ${_panel} panel FULL JOIN ${_feed_winners} feed USING (id, date)
