-- needs: clean_customer_feed
WITH s AS (
  SELECT *,
         lag(country) OVER w AS pc, lag(country_code) OVER w AS pcc, lag(region) OVER w AS pr,
         row_number() OVER w AS rn
  FROM clean_customer_feed
  WINDOW w AS (PARTITION BY customerid ORDER BY feed_date)
), r AS (
  SELECT *, CASE WHEN rn = 1 OR country IS DISTINCT FROM pc OR country_code IS DISTINCT FROM pcc
                      OR region IS DISTINCT FROM pr THEN feed_date END AS run
  FROM s
)
SELECT customerid, country, country_code, region,
       min(feed_date) OVER (PARTITION BY customerid) AS record_insert_date,
       max(run) OVER (PARTITION BY customerid) AS record_update_date
FROM r
QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY feed_date DESC) = 1
