-- star_orphan_facts: reference SQL (DuckDB) over the input tables, used by the tests.
WITH custs AS (
    SELECT c.customer_id, bool_or(co.country_id IS NOT NULL) AS has_country
    FROM customer_dim c LEFT JOIN (SELECT DISTINCT country_id FROM country_dim) co ON c.country_id = co.country_id
    GROUP BY c.customer_id
),
checked AS (
    SELECT sf.sales_id, sf.time_key, sf.customer_id, sf.product_id,
           sf.time_key NOT IN (SELECT time_key FROM time_dim) AS no_time,
           cu.customer_id IS NULL AS no_customer,
           cu.customer_id IS NOT NULL AND NOT cu.has_country AS no_country,
           sf.product_id NOT IN (SELECT product_id FROM product_dim) AS no_product
    FROM sales_fact sf LEFT JOIN custs cu ON sf.customer_id = cu.customer_id
)
SELECT sales_id, time_key, customer_id, product_id,
       list_filter([CASE WHEN no_time THEN 'time' END, CASE WHEN no_customer THEN 'customer' END,
                    CASE WHEN no_country THEN 'country' END, CASE WHEN no_product THEN 'product' END],
                   lambda x: x IS NOT NULL) AS missing
FROM checked WHERE no_time OR no_customer OR no_country OR no_product
