-- country_share: reference SQL (DuckDB) over the input tables, used by the tests.
WITH by_country AS (
    SELECT country_name, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,3)) AS total_price FROM sales_view
    WHERE country_name IS NOT NULL GROUP BY country_name
)
SELECT country_name, total_price,
       CASE WHEN sum(total_price) OVER () <> 0
            THEN CAST(total_price AS DOUBLE) / CAST(sum(total_price) OVER () AS DOUBLE) END AS share
FROM by_country ORDER BY country_name
