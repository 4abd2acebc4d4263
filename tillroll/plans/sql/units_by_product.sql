-- units_by_product: reference SQL (DuckDB) over the input tables, used by the tests.
SELECT description, CAST(sum(quantity) AS BIGINT) AS quantity FROM sales_view
WHERE description IS NOT NULL GROUP BY description
