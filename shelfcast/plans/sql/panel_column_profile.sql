WITH counts AS (
    SELECT column_name, count(*) AS n_rows, count(value) AS n_non_null,
        count(DISTINCT value) AS n_distinct
    FROM (SELECT COLUMNS(*)::VARCHAR FROM demand_panel)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name),
described AS (
    SELECT column_name, row_number() OVER ()::INT AS column_no,
        CASE column_type
            WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type)
        END AS data_type
    FROM (DESCRIBE demand_panel))
SELECT described.*, coalesce(n_rows, 0) AS n_rows, coalesce(n_non_null, 0) AS n_non_null,
    coalesce(n_distinct, 0) AS n_distinct
FROM described LEFT JOIN counts USING (column_name)
