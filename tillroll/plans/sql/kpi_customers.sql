-- kpi_customers: reference SQL (DuckDB) over the input tables, used by the tests.
SELECT count(DISTINCT customer_id) AS customers FROM sales_view
