-- needs: product_rows
WITH v AS (
  SELECT DISTINCT feed_date, code_t AS stockcode, description_t AS description, price_t AS unitprice
  FROM product_rows WHERE reason IS NULL
), top AS (
  SELECT * FROM v
  QUALIFY stockcode = max(stockcode) OVER (PARTITION BY feed_date, description)
)
SELECT feed_date, stockcode, description, unitprice FROM top
QUALIFY row_number() OVER (PARTITION BY feed_date, stockcode ORDER BY description, unitprice) = 1
