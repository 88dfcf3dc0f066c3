-- needs: price_history
SELECT date_trunc('month', eff_start_date)::DATE AS month,
       count(*) FILTER (WHERE price_change > 0) AS rises,
       count(*) FILTER (WHERE price_change < 0) AS drops,
       count(*) FILTER (WHERE price_change = 0) AS same_price
FROM price_history WHERE previous_unitprice IS NOT NULL
GROUP BY 1
