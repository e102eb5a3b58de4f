WITH traced AS (
    SELECT run_id, search_id, row_number() OVER finish::INT AS finish_no, nrmse,
        min(nrmse) OVER finish AS best_so_far,
        coalesce(nrmse < min(nrmse) OVER earlier, true) AS improved
    FROM ${_scored_runs}
    WHERE ended_at IS NOT NULL
    WINDOW finish AS (PARTITION BY search_id ORDER BY ended_at, run_id),
        earlier AS (finish ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT *,
    finish_no - max(finish_no) FILTER (improved) OVER (PARTITION BY search_id ORDER BY finish_no)
        AS runs_since_best
FROM traced
