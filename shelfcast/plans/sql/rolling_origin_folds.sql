WITH histories AS (
    SELECT fold, id, count(*) AS n_history, max(date) AS last_known_date
    FROM ${fold_fitting_rows} GROUP BY ALL)
SELECT fold, id, date, cutoff, (date - cutoff)::INT AS horizon_step, demand,
    coalesce(n_history, 0) AS n_history, last_known_date
FROM ${_panel}
JOIN ${_folds} ON date > cutoff AND date <= cutoff + 28
LEFT JOIN histories USING (fold, id)
WHERE demand IS NOT NULL
