-- The 10 countries whose USD sales fell most.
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
), summary AS (
  SELECT region, product_id, product, license_type, country,
         count(DISTINCT CASE WHEN year(exec_date) = 2018 THEN item_id END) AS orders_base,
         sum(CASE WHEN year(exec_date) = 2018 THEN quantity END) AS quantity_base,
         count(DISTINCT CASE WHEN year(exec_date) = 2019 THEN item_id END) AS orders_cur,
         sum(CASE WHEN year(exec_date) = 2019 THEN quantity END) AS quantity_cur,
         CAST(coalesce(sum(CASE WHEN year(exec_date) = 2018 THEN amount_total / rate END), 0) AS DOUBLE) AS sales_usd_base,
         CAST(coalesce(sum(CASE WHEN year(exec_date) = 2019 THEN amount_total / rate END), 0) AS DOUBLE) AS sales_usd_cur
  FROM paid GROUP BY region, product_id, product, license_type, country
)
SELECT CAST(row_number() OVER (ORDER BY difference, country) AS INTEGER) AS rank, *
FROM (SELECT country, sum(sales_usd_base) AS sales_usd_base, sum(sales_usd_cur) AS sales_usd_cur,
             sum(sales_usd_cur) - sum(sales_usd_base) AS difference
      FROM summary GROUP BY country) WHERE difference < 0
ORDER BY difference, country LIMIT 10
