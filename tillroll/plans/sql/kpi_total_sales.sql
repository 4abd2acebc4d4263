-- kpi_total_sales: reference SQL (DuckDB) over the input tables, used by the tests.
WITH total AS (
SELECT CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,3)) AS total_sales FROM sales_view
)
SELECT total_sales,
       CASE WHEN total_sales < 0 THEN '-$' ELSE '$' END
       || format('{:,.2f}', CAST(round(abs(total_sales), 2) AS DECIMAL(28,2))) AS display
FROM total
