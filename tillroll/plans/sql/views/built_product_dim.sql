WITH product_pick AS (
    SELECT StockCode, Description,
           row_number() OVER (PARTITION BY StockCode
                              ORDER BY InvoiceDate DESC NULLS LAST, Description DESC) AS rn
    FROM clean_lines
)
SELECT StockCode AS product_id, Description AS description FROM product_pick WHERE rn = 1
