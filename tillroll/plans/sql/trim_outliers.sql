-- trim_outliers: reference SQL (DuckDB) over the input tables, used by the tests.
WITH kept AS (
    SELECT * FROM invoice_lines WHERE CustomerID IS NOT NULL AND Quantity > 0
),
bounds AS (
    SELECT round(quantile_cont(CAST(Quantity AS DOUBLE), 0.01), 9) AS q_lo,
           round(quantile_cont(CAST(Quantity AS DOUBLE), 0.99), 9) AS q_hi,
           round(quantile_cont(CAST(UnitPrice AS DOUBLE), 0.01), 9) AS p_lo,
           round(quantile_cont(CAST(UnitPrice AS DOUBLE), 0.99), 9) AS p_hi
    FROM kept
)
SELECT k.InvoiceNo, k.StockCode, k.Description, k.Quantity, k.InvoiceDate, k.UnitPrice,
       k.CustomerID, k.Country, k.source_file, k.received_at
FROM kept k, bounds b
WHERE k.Quantity BETWEEN b.q_lo AND b.q_hi AND k.UnitPrice BETWEEN b.p_lo AND b.p_hi
