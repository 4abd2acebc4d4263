SELECT quantity, total_price, invoice_date, customer_id, country_name, description
FROM built_sales_fact
JOIN built_time_dim USING (time_key)
JOIN built_customer_dim USING (customer_id)
JOIN built_country_dim USING (country_id)
JOIN built_product_dim USING (product_id)
