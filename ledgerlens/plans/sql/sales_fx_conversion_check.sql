-- Paid first-half orders counted by the state of their same-day rate rows.
WITH o AS (
  SELECT * FROM sales_orders
  WHERE is_paid = 1 AND year(exec_date) IN (2018, 2019) AND month(exec_date) BETWEEN 1 AND 6
), r AS (
  SELECT rate_date, currency, count(*) AS n, min(rate) AS rate FROM fx_rates GROUP BY 1, 2
)
SELECT o.currency,
       CASE WHEN r.n IS NULL THEN 'missing_rate'
            WHEN r.n > 1 THEN 'duplicate_rate'
            WHEN r.rate IS NULL OR r.rate <= 0 OR (o.currency = 'USD' AND r.rate <> 1) THEN 'invalid_rate'
            ELSE 'ok' END AS status,
       count(*) AS orders
FROM o LEFT JOIN r ON r.rate_date = o.exec_date AND r.currency = o.currency
GROUP BY 1, 2
