-- needs: current_prices
WITH m AS (SELECT CAST(round(avg(unitprice), 2) AS DECIMAL(18,2)) AS avg_unit_price FROM current_prices)
SELECT stockcode, unitprice, avg_unit_price,
       CASE WHEN unitprice > avg_unit_price THEN 'Above avg value product'
            WHEN unitprice = avg_unit_price THEN 'Avg value product'
            ELSE 'Below avg value product' END AS product_group
FROM current_prices, m
