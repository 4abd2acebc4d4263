-- line_total: reference SQL (DuckDB) over the input tables, used by the tests.
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, source_file, received_at, CAST(Quantity * UnitPrice AS DECIMAL(18,3)) AS TotalPrice FROM invoice_lines
