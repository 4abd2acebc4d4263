-- fill_description: reference SQL (DuckDB) over the input tables, used by the tests.
SELECT InvoiceNo, StockCode, coalesce(Description, 'No Description') AS Description,
       Quantity, InvoiceDate, UnitPrice, CustomerID, Country, source_file, received_at
FROM invoice_lines
