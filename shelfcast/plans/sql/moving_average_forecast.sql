WITH latest AS (
    SELECT id, demand FROM ${_panel}
    WHERE demand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY date DESC) <= 28)
SELECT id, date, count(demand)::INT AS n_used, avg(demand) AS predicted
FROM ${_coming_days} LEFT JOIN latest USING (id)
GROUP BY id, date
