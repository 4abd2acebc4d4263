-- country_options: reference SQL (DuckDB) over the input tables, used by the tests.
SELECT DISTINCT country_name FROM sales_view WHERE country_name IS NOT NULL ORDER BY country_name
