SELECT DISTINCT * FROM (
    SELECT * REPLACE (coalesce(id, item_id || '_' || store_id) AS id) FROM demand_panel
)
WHERE id IS NOT NULL
