-- duplicate_lines: reference SQL (DuckDB) over the input tables, used by the tests.
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       source_file, received_at, count(*) AS copies
FROM invoice_lines
GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
         source_file, received_at
HAVING count(*) > 1
