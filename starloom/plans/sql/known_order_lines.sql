-- needs: order_rows, customer_dim_scd1, product_dim_scd2
-- Distinct validated lines with a known customer and a current product.
SELECT invoiceno, stockcode, CAST(quantity AS BIGINT) AS quantity, invoicedate, customerid
FROM (
  SELECT DISTINCT invoiceno, stockcode, quantity, invoicedate, customerid
  FROM order_rows
  WHERE customerid IS NOT NULL AND regexp_full_match(quantity, '-?[0-9]+')
    AND TRY_CAST(quantity AS BIGINT) > 0
) v
WHERE customerid IN (SELECT customerid FROM customer_dim_scd1)
  AND stockcode IN (SELECT stockcode FROM product_dim_scd2 WHERE eff_end_date = DATE '2099-12-31')
