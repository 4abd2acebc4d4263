SELECT customer_id, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,3)) AS total_spend,
       count(sales_id) AS purchase_frequency, max(invoice_date) AS last_purchase_date
FROM dated_sales GROUP BY customer_id
