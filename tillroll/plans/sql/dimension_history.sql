-- dimension_history: reference SQL (DuckDB) over the input tables, used by the tests.
WITH entries AS (
    SELECT 'customer' AS kind, CAST(CustomerID AS VARCHAR) AS code, Country AS value, InvoiceDate AS day FROM clean_lines
    UNION ALL
    SELECT 'product', StockCode, Description, InvoiceDate FROM clean_lines
),
days AS (
    SELECT kind, code, day, max(value) AS value FROM entries
    WHERE value IS NOT NULL AND day IS NOT NULL GROUP BY kind, code, day
),
marked AS (
    SELECT *, lag(value) OVER (PARTITION BY kind, code ORDER BY day) AS earlier FROM days
)
SELECT kind, code, value, day AS valid_from,
       CAST(lead(day) OVER (PARTITION BY kind, code ORDER BY day) - 1 AS DATE) AS valid_to
FROM marked WHERE value IS DISTINCT FROM earlier
