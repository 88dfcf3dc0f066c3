-- needs: price_history
SELECT stockcode, count(*) AS versions,
       count(*) FILTER (WHERE price_change <> 0) AS price_changes,
       min(unitprice) AS min_price, max(unitprice) AS max_price,
       arg_min(unitprice, eff_start_date) AS first_price,
       arg_max(unitprice, eff_start_date) AS current_price
FROM price_history GROUP BY stockcode
