-- daily_sales: reference SQL (DuckDB) over the input tables, used by the tests.
SELECT invoice_date, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,3)) AS total_price FROM dated_sales GROUP BY invoice_date
