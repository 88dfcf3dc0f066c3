-- needs: order_fact_merge, current_products
SELECT stockcode, description, unitprice FROM current_products
WHERE stockcode NOT IN (SELECT stockcode FROM order_fact_merge)
