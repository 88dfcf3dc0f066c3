-- needs: clean_product_feed
WITH s AS (
  SELECT *, lag(description) OVER w AS pd, lag(unitprice) OVER w AS pp, row_number() OVER w AS rn
  FROM clean_product_feed
  WINDOW w AS (PARTITION BY stockcode ORDER BY feed_date)
), v AS (
  SELECT stockcode, description, unitprice, feed_date AS eff_start_date FROM s
  WHERE rn = 1 OR description IS DISTINCT FROM pd OR unitprice IS DISTINCT FROM pp
)
SELECT stockcode, description, unitprice, eff_start_date,
       coalesce(lead(eff_start_date) OVER (PARTITION BY stockcode ORDER BY eff_start_date),
                DATE '2099-12-31') AS eff_end_date
FROM v
