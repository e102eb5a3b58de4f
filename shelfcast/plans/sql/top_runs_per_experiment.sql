SELECT experiment,
    row_number() OVER (PARTITION BY experiment ORDER BY nrmse, run_id)::INT AS run_rank,
    run_id, search_id, search_kind, algorithm, nrmse
FROM ${_scored_runs}
QUALIFY run_rank <= 10
