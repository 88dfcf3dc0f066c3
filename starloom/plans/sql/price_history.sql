-- needs: product_dim_scd2
SELECT stockcode, description, unitprice, eff_start_date, eff_end_date,
       lag(unitprice) OVER w AS previous_unitprice,
       CAST(unitprice - lag(unitprice) OVER w AS DECIMAL(18,4)) AS price_change
FROM product_dim_scd2
WINDOW w AS (PARTITION BY stockcode ORDER BY eff_start_date)
