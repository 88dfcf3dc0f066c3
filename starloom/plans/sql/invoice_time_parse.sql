SELECT invoicedate,
       CASE WHEN regexp_full_match(trim(invoicedate, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
            THEN try_strptime(trim(invoicedate, ' '), '%m/%d/%Y %H:%M') END AS invoice_time,
       count(*) AS lines
FROM order_lines WHERE invoicedate IS NOT NULL GROUP BY invoicedate
