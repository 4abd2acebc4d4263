-- top_products_by_month: reference SQL (DuckDB) over the input tables, used by the tests.
WITH units AS (
    SELECT strftime(invoice_date, '%Y-%m') AS month, description, CAST(sum(quantity) AS BIGINT) AS quantity FROM sales_view
    WHERE description IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY quantity DESC, description) AS INTEGER) AS rank,
           description, quantity
    FROM units
)
SELECT * FROM ranked WHERE rank <= 10 ORDER BY month, rank
