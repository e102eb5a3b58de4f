SELECT fold, id, date, cutoff, demand
FROM ${_panel} JOIN ${_folds} ON date <= cutoff
WHERE demand IS NOT NULL
