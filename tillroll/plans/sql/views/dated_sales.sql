SELECT sf.sales_id, sf.customer_id, sf.product_id, sf.quantity, sf.total_price, t.invoice_date
FROM sales_fact sf JOIN time_dim t ON sf.time_key = t.time_key
