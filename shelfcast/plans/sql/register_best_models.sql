WITH best AS (
    SELECT search_id, experiment AS model_name, run_id, model_path FROM ${_scored_runs}
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY nrmse, run_id) = 1),
highest AS (SELECT model_name, max(model_version) AS version FROM model_registry GROUP BY ALL)
SELECT model_name, model_version, run_id, model_path, description, false AS is_new
FROM model_registry
UNION ALL
SELECT model_name,
    (coalesce(version, 0) + row_number() OVER (PARTITION BY model_name ORDER BY search_id))::INT,
    run_id, model_path, 'best run of search', true
FROM best
ANTI JOIN model_registry USING (model_name, run_id)
LEFT JOIN highest USING (model_name)
WHERE model_path IS NOT NULL
