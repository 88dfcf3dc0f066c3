-- needs: order_fact_merge, current_prices, customer_dim_scd1
SELECT f.customerid, d.country, d.region, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(round(sum(f.quantity * p.unitprice), 2) AS DECIMAL(18,2)) AS revenue
FROM order_fact_merge f JOIN current_prices p USING (stockcode)
JOIN customer_dim_scd1 d USING (customerid)
GROUP BY f.customerid, d.country, d.region
