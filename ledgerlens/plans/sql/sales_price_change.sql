-- Lowest and highest unit prices per period for items sold in both.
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
SELECT product_id, license_type, currency,
       min(price_item) FILTER (WHERE year(exec_date) = 2018) AS min_base,
       max(price_item) FILTER (WHERE year(exec_date) = 2018) AS max_base,
       min(price_item) FILTER (WHERE year(exec_date) = 2019) AS min_cur,
       max(price_item) FILTER (WHERE year(exec_date) = 2019) AS max_cur,
       min(price_item) FILTER (WHERE year(exec_date) = 2018) <> min(price_item) FILTER (WHERE year(exec_date) = 2019)
       OR max(price_item) FILTER (WHERE year(exec_date) = 2018) <> max(price_item) FILTER (WHERE year(exec_date) = 2019)
         AS changed
FROM paid GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE year(exec_date) = 2018) > 0 AND count(*) FILTER (WHERE year(exec_date) = 2019) > 0
