SELECT fold::INT AS fold, (SELECT max(date) FROM demand_panel) - 28 * (5 - fold::INT) AS cutoff
FROM range(1, 4) folds(fold)
