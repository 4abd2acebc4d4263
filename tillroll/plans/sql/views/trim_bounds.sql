SELECT round(quantile_cont(CAST(Quantity AS DOUBLE), 0.01), 9) AS q_lo,
       round(quantile_cont(CAST(Quantity AS DOUBLE), 0.99), 9) AS q_hi,
       round(quantile_cont(CAST(UnitPrice AS DOUBLE), 0.01), 9) AS p_lo,
       round(quantile_cont(CAST(UnitPrice AS DOUBLE), 0.99), 9) AS p_hi
FROM ruled_lines
