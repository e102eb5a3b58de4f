WITH features AS ${build_feature_table},
sets AS (
    SELECT 'full' AS set_name, * FROM features
    UNION ALL
    SELECT if(date <= max(date) OVER () - 28, 'train', 'test'), * FROM features)
SELECT set_name, id, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
    sum(demand)::BIGINT AS demand_sum, sum(rolling_std_t180) AS rolling_std_t180_sum
FROM sets
GROUP BY set_name, id
