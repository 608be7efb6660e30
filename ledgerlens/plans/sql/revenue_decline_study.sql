-- Marked product drill-down for countries with a falling comparison row.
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
), snap AS (
  SELECT CAST(year(exec_date) AS INTEGER) AS period_year, region, product_id, product, license_type,
         country, rate, currency, price_item,
         count(DISTINCT order_id) AS orders, sum(quantity) AS quantity,
         CAST(sum(amount_total) AS DECIMAL(38,2)) AS sales
  FROM paid
  GROUP BY year(exec_date), region, product_id, product, license_type, country, exec_date,
           price_item, rate, currency
)
SELECT * FROM (SELECT *, CASE WHEN revenue_difference >= 0 THEN 'none'
                 WHEN revenue_difference <= 0.5 * min(revenue_difference) OVER (PARTITION BY country, currency)
                 THEN 'high' ELSE 'low' END AS severity
FROM (SELECT country, product, currency,
       CAST(coalesce(sum(sales) FILTER (WHERE period_year = 2019), 0) AS DECIMAL(38,2)) AS revenue_cur,
       CAST(coalesce(sum(sales) FILTER (WHERE period_year = 2018), 0) AS DECIMAL(38,2)) AS revenue_base,
       CAST(coalesce(sum(sales) FILTER (WHERE period_year = 2019), 0)
            - coalesce(sum(sales) FILTER (WHERE period_year = 2018), 0) AS DECIMAL(38,2)) AS revenue_difference
FROM snap GROUP BY 1, 2, 3)) WHERE country IN (SELECT country FROM (SELECT c.country, c.currency, c.revenue AS revenue_cur, b.revenue AS revenue_base,
       CAST(c.revenue - b.revenue AS DECIMAL(38,2)) AS difference,
       CAST(c.revenue - b.revenue AS DOUBLE) * 100.0 / NULLIF(CAST(b.revenue AS DOUBLE), 0) AS difference_pct
FROM (SELECT country, currency, CAST(sum(sales) AS DECIMAL(38,2)) AS revenue FROM snap
      WHERE period_year = 2019 GROUP BY 1, 2) c
JOIN (SELECT country, currency, CAST(sum(sales) AS DECIMAL(38,2)) AS revenue FROM snap
      WHERE period_year = 2018 GROUP BY 1, 2) b ON c.country = b.country) WHERE difference < 0)
