-- top_products_by_country: reference SQL (DuckDB) over the input tables, used by the tests.
WITH units AS (
    SELECT country_name, description, CAST(sum(quantity) AS BIGINT) AS quantity FROM sales_view
    WHERE description IS NOT NULL AND country_name IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT country_name, CAST(row_number() OVER (PARTITION BY country_name ORDER BY quantity DESC, description) AS INTEGER) AS rank,
           description, quantity
    FROM units
)
SELECT * FROM ranked WHERE rank <= 10 ORDER BY country_name, rank
