SELECT CAST(year(InvoiceDate) * 10000 + month(InvoiceDate) * 100 + day(InvoiceDate) AS INTEGER) AS time_key,
       CustomerID AS customer_id, StockCode AS product_id, Quantity AS quantity,
       TotalPrice AS total_price
FROM clean_lines
