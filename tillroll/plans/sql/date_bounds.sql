-- date_bounds: reference SQL (DuckDB) over the input tables, used by the tests.
SELECT min(invoice_date) AS min_date, max(invoice_date) AS max_date FROM sales_view
