SELECT id, date, feed_id, item_id, store_id, demand, sell_price FROM ${_feed_winners}
