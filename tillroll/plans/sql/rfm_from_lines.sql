-- rfm_from_lines: reference SQL (DuckDB) over the input tables, used by the tests.
WITH dated AS (
    SELECT f.customer_id, f.total_price, t.invoice_date, 1 AS sales_id
    FROM built_sales_fact f JOIN built_time_dim t ON f.time_key = t.time_key
),
totals AS (
    SELECT customer_id, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,3)) AS total_spend,
           count(sales_id) AS purchase_frequency, max(invoice_date) AS last_purchase_date
    FROM dated GROUP BY customer_id
),
rfm AS (
    SELECT t.*, CAST(date_diff('day', t.last_purchase_date, m.latest) AS BIGINT) AS recency
    FROM totals t, (SELECT max(last_purchase_date) AS latest FROM totals) m
)
SELECT * FROM rfm
