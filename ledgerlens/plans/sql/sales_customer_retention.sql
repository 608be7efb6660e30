-- Per country: first-half 2018 paying customers, those paying again in H1 2019, and new ones.
WITH p AS (
  SELECT o.customer_id, c.name AS country, o.exec_date
  FROM sales_orders o
  JOIN shop_customers cu ON cu.customer_id = o.customer_id
  JOIN shop_countries c ON c.country_id = cu.country_id
  WHERE o.is_paid = 1
), b AS (
  SELECT DISTINCT country, customer_id FROM p
  WHERE exec_date >= DATE '2018-01-01' AND exec_date < DATE '2018-07-01'
), k AS (
  SELECT DISTINCT country, customer_id FROM p
  WHERE exec_date >= DATE '2019-01-01' AND exec_date < DATE '2019-07-01'
), g AS (
  SELECT coalesce(b.country, k.country) AS country,
         count(b.customer_id) AS base_customers,
         count(*) FILTER (WHERE b.customer_id IS NOT NULL AND k.customer_id IS NOT NULL) AS retained,
         count(*) FILTER (WHERE b.customer_id IS NULL) AS new_customers
  FROM b FULL OUTER JOIN k ON k.country = b.country AND k.customer_id = b.customer_id
  GROUP BY 1
)
SELECT *, CAST(retained AS DOUBLE) / NULLIF(CAST(base_customers AS DOUBLE), 0) AS retention FROM g
