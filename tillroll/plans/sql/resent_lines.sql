-- resent_lines: reference SQL (DuckDB) over the input tables, used by the tests.
WITH numbered AS (
    SELECT *, row_number() OVER () AS n FROM invoice_lines
),
matched AS (
    SELECT a.*, f.source_file AS original_file, f.received_at AS original_received_at,
           row_number() OVER (PARTITION BY a.n ORDER BY f.received_at, f.source_file) AS place
    FROM numbered a JOIN invoice_lines f
      ON a.InvoiceNo IS NOT DISTINCT FROM f.InvoiceNo AND a.StockCode IS NOT DISTINCT FROM f.StockCode
     AND a.Description IS NOT DISTINCT FROM f.Description AND a.Quantity IS NOT DISTINCT FROM f.Quantity
     AND a.InvoiceDate IS NOT DISTINCT FROM f.InvoiceDate AND a.UnitPrice IS NOT DISTINCT FROM f.UnitPrice
     AND a.CustomerID IS NOT DISTINCT FROM f.CustomerID AND a.Country IS NOT DISTINCT FROM f.Country
     AND f.source_file <> a.source_file AND f.received_at < a.received_at
    WHERE starts_with(a.source_file, 'store_resend_')
)
SELECT InvoiceNo, StockCode, InvoiceDate, source_file, received_at, original_file, original_received_at,
       CAST(floor(date_diff('microsecond', original_received_at, received_at) / 60000000.0) AS BIGINT) AS delay_minutes
FROM matched WHERE place = 1
