-- rfm_standardize: reference SQL (DuckDB) over the input tables, used by the tests.
WITH stats AS (
    SELECT avg(CAST(total_spend AS DOUBLE)) AS ms, stddev_pop(CAST(total_spend AS DOUBLE)) AS ss,
           avg(CAST(purchase_frequency AS DOUBLE)) AS mf, stddev_pop(CAST(purchase_frequency AS DOUBLE)) AS sf,
           avg(CAST(recency AS DOUBLE)) AS mr, stddev_pop(CAST(recency AS DOUBLE)) AS sr
    FROM features_by_customer
)
SELECT customer_id,
       CASE WHEN ss > 0 THEN (CAST(total_spend AS DOUBLE) - ms) / ss ELSE 0.0 END AS spend_z,
       CASE WHEN sf > 0 THEN (CAST(purchase_frequency AS DOUBLE) - mf) / sf ELSE 0.0 END AS frequency_z,
       CASE WHEN sr > 0 THEN (CAST(recency AS DOUBLE) - mr) / sr ELSE 0.0 END AS recency_z
FROM features_by_customer, stats
