-- needs: customer_country_history
SELECT DATE '2025-03-05' AS as_of, customerid, country, country_code, region,
       (SELECT min(eff_start_date) FROM customer_country_history g WHERE g.customerid = h.customerid) AS record_insert_date,
       eff_start_date AS record_update_date
FROM customer_country_history h WHERE eff_start_date <= DATE '2025-03-05' AND DATE '2025-03-05' < eff_end_date
