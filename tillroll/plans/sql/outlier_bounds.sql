-- outlier_bounds: reference SQL (DuckDB) over the input tables, used by the tests.
WITH kept AS (
    SELECT CAST(Quantity AS DOUBLE) AS q, CAST(UnitPrice AS DOUBLE) AS p
    FROM invoice_lines WHERE CustomerID IS NOT NULL AND Quantity > 0
)
SELECT 'Quantity' AS measure, round(quantile_cont(q, 0.01), 9) AS lower, round(quantile_cont(q, 0.99), 9) AS upper FROM kept
UNION ALL
SELECT 'UnitPrice', round(quantile_cont(p, 0.01), 9), round(quantile_cont(p, 0.99), 9) FROM kept
