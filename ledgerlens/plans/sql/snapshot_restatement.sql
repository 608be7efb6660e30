-- First-half 2018 snapshot revenue per country and currency: as of 2018-07-05 vs now.
WITH paid AS (
  SELECT i.item_id, i.order_id, o.exec_date, o.created_at, c.region, c.name AS country, i.product_id,
         p.name AS product, i.license_type, o.currency, r.rate, i.price_item, i.quantity,
         i.amount_total
  FROM order_items i
  JOIN sales_orders o ON o.order_id = i.order_id
  JOIN shop_customers cu ON cu.customer_id = o.customer_id
  JOIN shop_countries c ON c.country_id = cu.country_id
  JOIN shop_products p ON p.product_id = i.product_id
  JOIN fx_rates r ON r.rate_date = o.exec_date AND r.currency = o.currency
  WHERE o.is_paid = 1 AND year(o.exec_date) = 2018 AND month(o.exec_date) BETWEEN 1 AND 6
    AND r.rate IS NOT NULL AND r.rate > 0
), a AS (
  SELECT country, currency, sum(amount_total) AS sales FROM paid
  WHERE created_at < TIMESTAMP '2018-07-05 00:00:00' GROUP BY 1, 2
), n AS (
  SELECT country, currency, sum(amount_total) AS sales FROM paid GROUP BY 1, 2
)
SELECT coalesce(a.country, n.country) AS country, coalesce(a.currency, n.currency) AS currency,
       CAST(coalesce(a.sales, 0) AS DECIMAL(38,2)) AS as_of_sales,
       CAST(coalesce(n.sales, 0) AS DECIMAL(38,2)) AS current_sales,
       CAST(coalesce(n.sales, 0) - coalesce(a.sales, 0) AS DECIMAL(38,2)) AS restated
FROM a FULL OUTER JOIN n ON n.country = a.country AND n.currency = a.currency
