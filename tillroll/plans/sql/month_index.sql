-- month_index: reference SQL (DuckDB) over the input tables, used by the tests.
SELECT month, sales, CAST(row_number() OVER (ORDER BY month) AS BIGINT) AS month_index FROM revenue_by_month ORDER BY month
