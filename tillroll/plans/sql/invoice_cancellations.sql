-- invoice_cancellations: reference SQL (DuckDB) over the input tables, used by the tests.
WITH lines AS (
    SELECT *, starts_with(InvoiceNo, 'C') AS cancel FROM invoice_lines
    WHERE InvoiceDate IS NOT NULL AND Country IS NOT NULL
),
grouped AS (
    SELECT strftime(CAST(InvoiceDate AS DATE), '%Y-%m') AS month, Country AS country,
           count(DISTINCT CASE WHEN cancel THEN InvoiceNo END) AS cancelled_invoices,
           count(DISTINCT InvoiceNo) AS invoices,
           count(CASE WHEN cancel THEN 1 END) AS cancelled_lines,
           CAST(coalesce(sum(CASE WHEN cancel AND Quantity < 0 THEN -Quantity END), 0) AS BIGINT) AS units_returned,
           CAST(coalesce(sum(CASE WHEN cancel AND Quantity < 0
                                  THEN CAST(-Quantity * UnitPrice AS DECIMAL(18,3)) END), 0) AS DECIMAL(28,3)) AS value_returned
    FROM lines GROUP BY 1, 2
)
SELECT month, country, cancelled_invoices, invoices,
       CASE WHEN invoices <> 0 THEN CAST(cancelled_invoices AS DOUBLE) / invoices END AS cancellation_rate,
       cancelled_lines, units_returned, value_returned
FROM grouped ORDER BY month, country
