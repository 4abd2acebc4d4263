SELECT InvoiceNo, StockCode, coalesce(Description, 'No Description') AS Description,
       Quantity, CAST(InvoiceDate AS DATE) AS InvoiceDate, UnitPrice, CustomerID,
       Country, source_file, received_at
FROM invoice_lines
WHERE CustomerID IS NOT NULL AND Quantity > 0
