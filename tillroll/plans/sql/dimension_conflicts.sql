-- dimension_conflicts: reference SQL (DuckDB) over the input tables, used by the tests.
WITH cust AS (
    SELECT CAST(CustomerID AS VARCHAR) AS code, Country AS v, InvoiceDate AS d FROM clean_lines WHERE Country IS NOT NULL
),
prod AS (
    SELECT StockCode AS code, Description AS v, InvoiceDate AS d FROM clean_lines WHERE Description IS NOT NULL
),
both_kinds AS (
    SELECT 'customer' AS kind, * FROM cust UNION ALL SELECT 'product', * FROM prod
),
ranked AS (
    SELECT kind, code, v, row_number() OVER (PARTITION BY kind, code ORDER BY d DESC NULLS LAST, v DESC) AS rn
    FROM both_kinds
)
SELECT kind, code, CAST(count(DISTINCT v) AS BIGINT) AS n_values, max(CASE WHEN rn = 1 THEN v END) AS winner
FROM ranked GROUP BY kind, code HAVING count(DISTINCT v) >= 2
