-- basket_rules: reference SQL (DuckDB) over the input tables, used by the tests.
WITH held AS (
    SELECT DISTINCT InvoiceNo AS basket, p.description AS product
    FROM clean_lines c JOIN built_product_dim p ON p.product_id = c.StockCode
),
sizes AS (
    SELECT product, count(*) AS n FROM held GROUP BY product
),
total AS (
    SELECT count(DISTINCT basket) AS n FROM held
),
pairs AS (
    SELECT a.product AS antecedent, b.product AS consequent, count(*) AS baskets
    FROM held a JOIN held b ON a.basket = b.basket AND a.product <> b.product
    GROUP BY a.product, b.product
)
SELECT antecedent, consequent, baskets, CAST(baskets AS DOUBLE) / t.n AS support,
       CAST(baskets AS DOUBLE) / a.n AS confidence, CAST(baskets AS DOUBLE) * t.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs, total t, sizes a, sizes b
WHERE a.product = antecedent AND b.product = consequent AND baskets * 100 >= t.n
