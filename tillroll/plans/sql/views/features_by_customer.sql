SELECT t.*, CAST(date_diff('day', t.last_purchase_date, m.latest) AS BIGINT) AS recency
FROM totals_by_customer t, (SELECT max(last_purchase_date) AS latest FROM totals_by_customer) m
