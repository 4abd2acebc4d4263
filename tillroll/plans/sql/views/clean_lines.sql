SELECT r.*, CAST(r.Quantity * r.UnitPrice AS DECIMAL(18,3)) AS TotalPrice
FROM ruled_lines r, trim_bounds b
WHERE r.Quantity BETWEEN b.q_lo AND b.q_hi AND r.UnitPrice BETWEEN b.p_lo AND b.p_hi
