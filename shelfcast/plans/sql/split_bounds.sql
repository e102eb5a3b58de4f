SELECT split, label AS set_name, min(date) AS first_date, max(date) AS last_date
FROM ${split_with_gap} UNPIVOT (label FOR split IN (set_name, strict_set_name, inner_set_name))
GROUP BY split, label
