WITH rounds AS (SELECT fold AS round_no, cutoff + 28 AS cutoff FROM ${_folds})
SELECT round_no, if(date <= cutoff, 'train', 'test') AS set_name, id, cutoff,
    count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
    coalesce(sum(demand), 0)::BIGINT AS demand_sum
FROM ${_panel} JOIN rounds ON date <= cutoff + 28
GROUP BY ALL
