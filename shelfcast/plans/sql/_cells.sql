-- Every day cell of the wide sales table.
SELECT * FROM sales_wide UNPIVOT INCLUDE NULLS (demand FOR day IN (COLUMNS('^d_\d+$')))
