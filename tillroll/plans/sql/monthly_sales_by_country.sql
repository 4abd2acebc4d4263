-- monthly_sales_by_country: reference SQL (DuckDB) over the input tables, used by the tests.
SELECT country_name, strftime(invoice_date, '%Y-%m') AS month, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,3)) AS total_price FROM sales_view
WHERE country_name IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
