SELECT invoice_date, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,3)) AS total_price FROM dated_sales WHERE invoice_date IS NOT NULL GROUP BY invoice_date
