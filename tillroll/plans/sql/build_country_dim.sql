-- build_country_dim: reference SQL (DuckDB) over the input tables, used by the tests.
SELECT * FROM built_country_dim
