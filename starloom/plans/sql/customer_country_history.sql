-- needs: clean_customer_feed
WITH s AS (
  SELECT *,
         lag(country) OVER w AS pc, lag(country_code) OVER w AS pcc, lag(region) OVER w AS pr,
         row_number() OVER w AS rn
  FROM clean_customer_feed
  WINDOW w AS (PARTITION BY customerid ORDER BY feed_date)
), v AS (
  SELECT customerid, country, country_code, region, feed_date AS eff_start_date FROM s
  WHERE rn = 1 OR country IS DISTINCT FROM pc OR country_code IS DISTINCT FROM pcc
        OR region IS DISTINCT FROM pr
)
SELECT customerid, country, country_code, region, eff_start_date,
       coalesce(lead(eff_start_date) OVER (PARTITION BY customerid ORDER BY eff_start_date),
                DATE '2099-12-31') AS eff_end_date
FROM v
