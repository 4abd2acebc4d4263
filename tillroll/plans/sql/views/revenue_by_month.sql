SELECT strftime(invoice_date, '%Y-%m') AS month, CAST(sum(total_price) AS DOUBLE) AS sales FROM revenue_by_day GROUP BY 1
