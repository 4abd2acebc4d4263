-- country_share_by_month: reference SQL (DuckDB) over the input tables, used by the tests.
WITH cells AS (
    SELECT country_name, strftime(invoice_date, '%Y-%m') AS month, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,3)) AS total_price FROM sales_view
    WHERE country_name IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1, 2
)
SELECT country_name, month, total_price,
       CASE WHEN sum(total_price) OVER (PARTITION BY month) <> 0
            THEN CAST(total_price AS DOUBLE) / CAST(sum(total_price) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM cells ORDER BY 1, 2
