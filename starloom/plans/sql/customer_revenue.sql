-- needs: customer_revenue_all
SELECT customerid, country, units, revenue FROM customer_revenue_all
