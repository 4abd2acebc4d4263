-- kpi_products: reference SQL (DuckDB) over the input tables, used by the tests.
SELECT count(DISTINCT description) AS products FROM sales_view
