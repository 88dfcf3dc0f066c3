-- needs: product_dim_scd2
SELECT DATE '2025-07-15' AS as_of, stockcode, description, unitprice, eff_start_date, eff_end_date
FROM product_dim_scd2
WHERE eff_start_date <= DATE '2025-07-15' AND DATE '2025-07-15' < eff_end_date
