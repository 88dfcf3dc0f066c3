-- needs: order_rows, customer_dim_scd1, product_dim_scd2
WITH g AS (
  SELECT invoiceno, stockcode, quantity, invoicedate, customerid, count(*) AS rows
  FROM order_rows GROUP BY ALL
), r AS (
  SELECT *,
    CASE
      WHEN customerid IS NULL THEN 'missing_customer'
      WHEN quantity IS NULL OR NOT regexp_full_match(quantity, '-?[0-9]+')
           OR TRY_CAST(quantity AS BIGINT) IS NULL THEN 'bad_quantity'
      WHEN TRY_CAST(quantity AS BIGINT) <= 0 THEN 'non_positive_quantity'
      WHEN customerid NOT IN (SELECT customerid FROM customer_dim_scd1) THEN 'unknown_customer'
      WHEN stockcode IS NULL OR stockcode NOT IN (SELECT stockcode FROM product_dim_scd2
                                                  WHERE eff_end_date = DATE '2099-12-31')
        THEN 'unknown_product'
    END AS reason
  FROM g
)
SELECT invoiceno, stockcode, quantity, invoicedate, customerid, reason, rows
FROM r WHERE reason IS NOT NULL
