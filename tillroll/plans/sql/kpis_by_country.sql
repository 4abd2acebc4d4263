-- kpis_by_country: reference SQL (DuckDB) over the input tables, used by the tests.
SELECT country_name, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,3)) AS total_sales, count(DISTINCT customer_id) AS customers,
       count(DISTINCT description) AS products
FROM sales_view WHERE country_name IS NOT NULL GROUP BY country_name ORDER BY country_name
