-- Yearly paid USD sales per country and normalised billing currency, with shares.
WITH own AS (
  SELECT currency, rate_date, min(rate) AS own_rate FROM fx_rates
  WHERE rate IS NOT NULL AND rate > 0
  GROUP BY currency, rate_date HAVING count(DISTINCT rate) = 1
), span AS (
  SELECT currency, min(rate_date) AS first_day FROM own GROUP BY currency
), days AS (
  SELECT currency, CAST(d AS DATE) AS rate_date FROM (
    SELECT currency, unnest(generate_series(CAST(first_day AS TIMESTAMP),
                                            CAST((SELECT max(rate_date) FROM fx_rates) AS TIMESTAMP),
                                            INTERVAL 1 DAY)) AS d
    FROM span)
), filled AS (
  SELECT d.rate_date, d.currency,
         last_value(o.own_rate IGNORE NULLS) OVER (PARTITION BY d.currency ORDER BY d.rate_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rate,
         o.own_rate IS NULL AS filled
  FROM days d LEFT JOIN own o ON o.currency = d.currency AND o.rate_date = d.rate_date
), items AS (SELECT DISTINCT ON (item_id) * FROM order_items)
, y AS (
  SELECT CAST(year(o.exec_date) AS INTEGER) AS year, c.name AS country, upper(trim(o.currency)) AS currency,
         CAST(coalesce(sum(i.amount_total / f.rate), 0) AS DOUBLE) AS sales_usd
  FROM items i
  JOIN sales_orders o ON o.order_id = i.order_id
  JOIN shop_customers cu ON cu.customer_id = o.customer_id
  JOIN shop_countries c ON c.country_id = cu.country_id
  JOIN filled f ON f.rate_date = o.exec_date AND f.currency = upper(trim(o.currency))
  WHERE o.is_paid = 1
  GROUP BY 1, 2, 3
)
SELECT *, sales_usd / NULLIF(sum(sales_usd) OVER (PARTITION BY year, country), 0) AS share FROM y
