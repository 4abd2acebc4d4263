-- kpis_by_month: reference SQL (DuckDB) over the input tables, used by the tests.
SELECT strftime(invoice_date, '%Y-%m') AS month, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,3)) AS total_sales, count(DISTINCT customer_id) AS customers,
       count(DISTINCT description) AS products
FROM sales_view WHERE invoice_date IS NOT NULL GROUP BY 1 ORDER BY 1
