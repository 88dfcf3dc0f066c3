-- needs: product_price_bands, order_fact_merge
SELECT date_trunc('month', f.invoicedate)::DATE AS month, b.product_group,
       CAST(sum(f.quantity) AS BIGINT) AS units
FROM order_fact_merge f JOIN product_price_bands b USING (stockcode)
WHERE f.invoicedate IS NOT NULL GROUP BY 1, 2
