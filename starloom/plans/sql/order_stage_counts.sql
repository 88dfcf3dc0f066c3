-- needs: order_rows, known_order_lines, clean_order_feed, customer_dim_scd1
WITH v AS (
  SELECT * FROM order_rows
  WHERE customerid IS NOT NULL AND regexp_full_match(quantity, '-?[0-9]+')
    AND TRY_CAST(quantity AS BIGINT) > 0
), d AS (SELECT DISTINCT invoiceno, stockcode, quantity, invoicedate, customerid FROM v)
SELECT 1 AS stage_order, 'input' AS stage, (SELECT count(*) FROM order_rows) AS row_count
UNION ALL SELECT 2, 'valid_quantity_and_customer', (SELECT count(*) FROM v)
UNION ALL SELECT 3, 'distinct', (SELECT count(*) FROM d)
UNION ALL SELECT 4, 'known_customer',
  (SELECT count(*) FROM d WHERE customerid IN (SELECT customerid FROM customer_dim_scd1))
UNION ALL SELECT 5, 'known_product', (SELECT count(*) FROM known_order_lines)
UNION ALL SELECT 6, 'collapsed', (SELECT count(*) FROM clean_order_feed)
