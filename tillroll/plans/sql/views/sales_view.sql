SELECT sales_id, quantity, total_price, invoice_date, year, month, customer_id, country_name, description
FROM sales_fact
JOIN time_dim USING (time_key)
JOIN customer_dim USING (customer_id)
JOIN country_dim USING (country_id)
JOIN product_dim USING (product_id)
