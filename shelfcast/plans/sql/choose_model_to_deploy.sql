WITH winners AS (
    SELECT experiment,
        min(nrmse) FILTER (search_kind = 'tuning') AS tuning_nrmse,
        min(nrmse) FILTER (search_kind = 'automatic') AS automatic_nrmse,
        arg_min(search_kind, (nrmse, run_id)) AS winner_kind,
        arg_min(run_id, (nrmse, run_id)) AS run_id
    FROM ${_scored_runs}
    WHERE search_kind IN ('tuning', 'automatic')
    GROUP BY experiment)
SELECT *, (
    SELECT max(model_version) FROM model_registry
    WHERE model_name = experiment AND model_registry.run_id = winners.run_id) AS model_version
FROM winners
