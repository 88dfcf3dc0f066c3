-- needs: clean_customer_feed
SELECT customerid, country, country_code, region,
       min(feed_date) OVER (PARTITION BY customerid) AS record_insert_date,
       feed_date AS record_update_date
FROM clean_customer_feed
QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY feed_date DESC) = 1
