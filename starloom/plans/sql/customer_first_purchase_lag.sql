-- needs: customer_dim_scd1
SELECT d.customerid, o.first_order, d.record_insert_date,
       CAST(date_diff('day', CAST(o.first_order AS DATE), d.record_insert_date) AS BIGINT) AS lag_days
FROM customer_dim_scd1 d
JOIN (SELECT trim(customerid, ' ') AS customerid, min(batch_hour) AS first_order
      FROM order_lines GROUP BY 1) o USING (customerid)
