-- raw_lines_top_products: reference SQL (DuckDB) over the input tables, used by the tests.
WITH units AS (
    SELECT description, CAST(sum(quantity) AS BIGINT) AS quantity FROM built_sales_view
    WHERE description IS NOT NULL GROUP BY description
)
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, description) AS INTEGER) AS rank, description, quantity
FROM units ORDER BY quantity DESC, description LIMIT 10
