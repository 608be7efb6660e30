-- USD change split into an exchange-rate effect and a business effect.
WITH paid AS (
  SELECT i.item_id, i.order_id, o.exec_date, c.region, c.name AS country, i.product_id,
         p.name AS product, i.license_type, o.currency, r.rate, i.price_item, i.quantity,
         i.amount_total
  FROM order_items i
  JOIN sales_orders o ON o.order_id = i.order_id
  JOIN shop_customers cu ON cu.customer_id = o.customer_id
  JOIN shop_countries c ON c.country_id = cu.country_id
  JOIN shop_products p ON p.product_id = i.product_id
  JOIN fx_rates r ON r.rate_date = o.exec_date AND r.currency = o.currency
  WHERE o.is_paid = 1 AND year(o.exec_date) IN (2018, 2019) AND month(o.exec_date) BETWEEN 1 AND 6
    AND r.rate IS NOT NULL AND r.rate > 0
)
SELECT country, currency, usd_cur - usd_base AS usd_change,
       CASE WHEN local_base <> 0 THEN usd_cur - local_cur * usd_base / local_base END AS fx_effect,
       CASE WHEN local_base <> 0 THEN local_cur * usd_base / local_base - usd_base END AS business_effect
FROM (SELECT country, currency,
             CAST(coalesce(sum(amount_total) FILTER (WHERE year(exec_date) = 2018), 0) AS DOUBLE) AS local_base,
             CAST(coalesce(sum(amount_total) FILTER (WHERE year(exec_date) = 2019), 0) AS DOUBLE) AS local_cur,
             CAST(coalesce(sum(amount_total / rate) FILTER (WHERE year(exec_date) = 2018), 0) AS DOUBLE) AS usd_base,
             CAST(coalesce(sum(amount_total / rate) FILTER (WHERE year(exec_date) = 2019), 0) AS DOUBLE) AS usd_cur
      FROM paid GROUP BY 1, 2)
