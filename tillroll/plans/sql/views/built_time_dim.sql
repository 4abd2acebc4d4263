SELECT CAST(year(InvoiceDate) * 10000 + month(InvoiceDate) * 100 + day(InvoiceDate) AS INTEGER) AS time_key,
       InvoiceDate AS invoice_date, CAST(year(InvoiceDate) AS INTEGER) AS year,
       CAST(month(InvoiceDate) AS INTEGER) AS month
FROM (SELECT DISTINCT InvoiceDate FROM clean_lines WHERE InvoiceDate IS NOT NULL)
