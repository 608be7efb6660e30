-- Each country's change in USD revenue between the first halves of 2018 and 2019 as five effects.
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
), items AS (SELECT DISTINCT ON (item_id) * FROM order_items
), sold AS (
  SELECT c.name AS country, o.currency, i.product_id, i.license_type, year(o.exec_date) = 2018 AS base,
         i.quantity AS q, i.amount_total AS l, CAST(i.amount_total AS DOUBLE) / CAST(f.rate AS DOUBLE) AS u
  FROM items i
  JOIN sales_orders o ON o.order_id = i.order_id
  JOIN shop_customers cu ON cu.customer_id = o.customer_id
  JOIN shop_countries c ON c.country_id = cu.country_id
  JOIN shop_products p ON p.product_id = i.product_id
  JOIN filled f ON f.rate_date = o.exec_date AND f.currency = o.currency
  WHERE o.is_paid = 1 AND year(o.exec_date) IN (2018, 2019) AND month(o.exec_date) BETWEEN 1 AND 6
), cells AS (
  SELECT country,
         CAST(coalesce(sum(q) FILTER (WHERE base), 0) AS DOUBLE) AS qb, CAST(coalesce(sum(q) FILTER (WHERE NOT base), 0) AS DOUBLE) AS qc,
         CAST(coalesce(sum(l) FILTER (WHERE base), 0) AS DOUBLE) AS lb, CAST(coalesce(sum(l) FILTER (WHERE NOT base), 0) AS DOUBLE) AS lc,
         coalesce(sum(u) FILTER (WHERE base), 0) AS ub, coalesce(sum(u) FILTER (WHERE NOT base), 0) AS uc
  FROM sold GROUP BY country, currency, product_id, license_type
), split AS (
  SELECT *, qb > 0 AND qc > 0 AND lb > 0 AND lc > 0 AS comparable FROM cells
), steps AS (
  SELECT country, sum(ub) AS usd_base, sum(uc) AS usd_cur,
         coalesce(sum(ub) FILTER (WHERE comparable), 0) AS b, coalesce(sum(uc) FILTER (WHERE comparable), 0) AS c,
         coalesce(sum(ub) FILTER (WHERE comparable) * sum(qc) FILTER (WHERE comparable) / sum(qb) FILTER (WHERE comparable), 0) AS g,
         coalesce(sum(ub * qc / qb) FILTER (WHERE comparable), 0) AS v,
         coalesce(sum(ub * lc / lb) FILTER (WHERE comparable), 0) AS p,
         coalesce(sum(uc - ub) FILTER (WHERE NOT comparable), 0) AS r
  FROM split GROUP BY country
)
SELECT country, if(abs(usd_base) < 0.01, 0, usd_base) AS usd_base, if(abs(usd_cur) < 0.01, 0, usd_cur) AS usd_cur,
       if(abs(usd_cur - usd_base) < 0.01, 0, usd_cur - usd_base) AS usd_change,
       if(abs(g - b) < 0.01, 0, g - b) AS volume_effect, if(abs(v - g) < 0.01, 0, v - g) AS mix_effect,
       if(abs(p - v) < 0.01, 0, p - v) AS price_effect, if(abs(c - p) < 0.01, 0, c - p) AS fx_effect,
       if(abs(r) < 0.01, 0, r) AS range_effect
FROM steps
