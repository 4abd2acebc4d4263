-- product_options: reference SQL (DuckDB) over the input tables, used by the tests.
SELECT DISTINCT description FROM sales_view WHERE description IS NOT NULL ORDER BY description
