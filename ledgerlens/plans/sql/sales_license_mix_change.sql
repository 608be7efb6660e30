-- Per country and licence type: paid items and USD sales of both first halves at the
-- carried-forward rate, each type's share of the country's USD sales, and its change.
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
), items AS (SELECT DISTINCT ON (item_id) * FROM order_items), agg AS (
  SELECT c.name AS country, i.license_type,
         count(*) FILTER (WHERE year(o.exec_date) = 2018) AS items_base,
         count(*) FILTER (WHERE year(o.exec_date) = 2019) AS items_cur,
         CAST(coalesce(sum(i.amount_total / f.rate) FILTER (WHERE year(o.exec_date) = 2018), 0)
              AS DOUBLE) AS sales_usd_base,
         CAST(coalesce(sum(i.amount_total / f.rate) FILTER (WHERE year(o.exec_date) = 2019), 0)
              AS DOUBLE) AS sales_usd_cur
  FROM items i
  JOIN sales_orders o ON o.order_id = i.order_id
  JOIN shop_customers cu ON cu.customer_id = o.customer_id
  JOIN shop_countries c ON c.country_id = cu.country_id
  JOIN filled f ON f.rate_date = o.exec_date AND f.currency = o.currency
  WHERE o.is_paid = 1 AND year(o.exec_date) IN (2018, 2019) AND month(o.exec_date) BETWEEN 1 AND 6
  GROUP BY 1, 2
), shares AS (
  SELECT *,
         CASE WHEN sum(sales_usd_base) OVER (PARTITION BY country) <> 0
              THEN sales_usd_base / sum(sales_usd_base) OVER (PARTITION BY country) END AS share_base,
         CASE WHEN sum(sales_usd_cur) OVER (PARTITION BY country) <> 0
              THEN sales_usd_cur / sum(sales_usd_cur) OVER (PARTITION BY country) END AS share_cur
  FROM agg
)
SELECT country, license_type, items_base, items_cur, sales_usd_base, sales_usd_cur,
       share_base, share_cur, share_cur - share_base AS share_change
FROM shares
