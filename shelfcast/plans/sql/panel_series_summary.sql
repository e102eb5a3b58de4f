SELECT count(*) AS n_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM demand_panel)) AS n_distinct_rows,
    count(DISTINCT (store_id, item_id)) AS n_series,
    count(DISTINCT id) AS n_ids,
    NOT EXISTS (
        SELECT 1 FROM demand_panel GROUP BY id HAVING count(DISTINCT (store_id, item_id)) > 1
        UNION ALL
        SELECT 1 FROM demand_panel GROUP BY store_id, item_id HAVING count(DISTINCT id) > 1
    ) AS ids_match,
    min(date) AS first_date, max(date) AS last_date,
    min(demand) AS min_demand, max(demand) AS max_demand
FROM demand_panel
