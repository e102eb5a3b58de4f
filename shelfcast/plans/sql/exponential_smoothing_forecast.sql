WITH RECURSIVE known AS MATERIALIZED (
    SELECT id, demand, row_number() OVER (PARTITION BY id ORDER BY date) AS n
    FROM ${_panel}
    WHERE demand IS NOT NULL),
smoothed AS (
    SELECT id, n, unnest([0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9])::DOUBLE AS alpha,
        0::DOUBLE AS sse, demand::DOUBLE AS level
    FROM known WHERE n = 1
    UNION ALL
    SELECT known.id, known.n, alpha, sse + (demand - level) ** 2, level + alpha * (demand - level)
    FROM smoothed JOIN known ON known.id = smoothed.id AND known.n = smoothed.n + 1),
finished AS (SELECT * FROM smoothed QUALIFY n = max(n) OVER (PARTITION BY id)),
near_best AS (SELECT * FROM finished QUALIFY sse <= min(sse) OVER (PARTITION BY id) * (1 + 1e-9))
SELECT id, n AS n_history, alpha, sse, level AS predicted
FROM near_best
QUALIFY alpha = min(alpha) OVER (PARTITION BY id)
