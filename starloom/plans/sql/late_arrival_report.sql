WITH p AS (
  SELECT batch_hour,
         CASE WHEN regexp_full_match(trim(invoicedate, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(trim(invoicedate, ' '), '%m/%d/%Y %H:%M') END AS t
  FROM order_lines
)
SELECT CAST(date_diff('hour', date_trunc('hour', t), batch_hour) AS BIGINT) AS lateness_hours,
       count(*) AS lines
FROM p WHERE t IS NOT NULL GROUP BY 1
