-- normalize_invoice_date: reference SQL (DuckDB) over the input tables, used by the tests.
SELECT InvoiceNo, StockCode, Description, Quantity, CAST(InvoiceDate AS DATE) AS InvoiceDate,
       UnitPrice, CustomerID, Country, source_file, received_at
FROM invoice_lines
