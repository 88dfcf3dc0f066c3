-- needs: known_order_lines
SELECT invoiceno, stockcode, customerid, CAST(sum(quantity) AS BIGINT) AS quantity,
       max(CASE WHEN regexp_full_match(invoicedate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                THEN try_strptime(invoicedate, '%m/%d/%Y %H:%M') END) AS invoicedate
FROM known_order_lines GROUP BY invoiceno, stockcode, customerid
