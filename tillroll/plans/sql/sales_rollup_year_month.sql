-- sales_rollup_year_month: reference SQL (DuckDB) over the input tables, used by the tests.
WITH cells AS (
    SELECT year, month, sum(total_price) AS total_price FROM sales_view
    WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
)
SELECT 'month' AS level, year, month, CAST(coalesce(total_price, 0) AS DECIMAL(28,3)) AS total_price FROM cells
UNION ALL
SELECT 'year', year, CAST(NULL AS INTEGER), CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,3)) FROM cells GROUP BY year
UNION ALL
SELECT 'total', CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,3)) FROM cells
ORDER BY year NULLS LAST, month NULLS LAST
