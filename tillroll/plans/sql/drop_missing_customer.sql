-- drop_missing_customer: reference SQL (DuckDB) over the input tables, used by the tests.
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, source_file, received_at FROM invoice_lines WHERE CustomerID IS NOT NULL
