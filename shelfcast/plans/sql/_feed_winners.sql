-- The feed row that counts for each series and day.
SELECT * FROM demand_feed
WHERE id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY received_at DESC, feed_id DESC) = 1
