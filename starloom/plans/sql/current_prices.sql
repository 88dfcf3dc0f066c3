-- needs: product_dim_scd2
SELECT stockcode, unitprice FROM product_dim_scd2 WHERE eff_end_date = DATE '2099-12-31'
