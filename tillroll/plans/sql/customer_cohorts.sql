-- customer_cohorts: reference SQL (DuckDB) over the input tables, used by the tests.
WITH active AS (
    SELECT DISTINCT sf.customer_id, date_trunc('month', t.invoice_date) AS month
    FROM sales_fact sf JOIN time_dim t ON sf.time_key = t.time_key
    WHERE sf.customer_id IS NOT NULL AND t.invoice_date IS NOT NULL
),
first AS (
SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id
),
counts AS (
    SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS BIGINT) AS months_since,
           count(*) AS customers
    FROM active a JOIN first f USING (customer_id) GROUP BY 1, 2
),
sizes AS (
SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1
)
SELECT strftime(c.cohort_month, '%Y-%m') AS cohort, c.months_since, c.customers, s.cohort_size,
       CAST(c.customers AS DOUBLE) / CAST(s.cohort_size AS DOUBLE) AS retention
FROM counts c JOIN sizes s USING (cohort_month)
ORDER BY cohort, months_since
