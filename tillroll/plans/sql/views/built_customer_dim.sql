WITH customer_pick AS (
    SELECT CustomerID, Country,
           row_number() OVER (PARTITION BY CustomerID
                              ORDER BY InvoiceDate DESC NULLS LAST, Country DESC) AS rn
    FROM clean_lines WHERE Country IS NOT NULL
)
SELECT c.CustomerID AS customer_id, d.country_id
FROM (SELECT DISTINCT CustomerID FROM clean_lines) c
LEFT JOIN customer_pick p ON p.CustomerID = c.CustomerID AND p.rn = 1
LEFT JOIN built_country_dim d ON d.country_name = p.Country
