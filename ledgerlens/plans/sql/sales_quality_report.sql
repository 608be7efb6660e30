-- Count of sales rows breaking each data rule.
SELECT 'repeated_item' AS rule,
       (SELECT count(*) - count(DISTINCT item_id) FROM order_items) AS rows
UNION ALL SELECT 'orphan_item', (SELECT count(*) FROM order_items i WHERE NOT EXISTS
  (SELECT 1 FROM sales_orders o WHERE o.order_id = i.order_id))
UNION ALL SELECT 'unknown_product', (SELECT count(*) FROM order_items i WHERE product_id IS NULL
  OR NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id))
UNION ALL SELECT 'bad_license', (SELECT count(*) FROM order_items
  WHERE license_type IS NULL OR license_type NOT IN ('New', 'Renewal', 'Upgrade'))
UNION ALL SELECT 'bad_quantity', (SELECT count(*) FROM order_items WHERE quantity IS NULL OR quantity <= 0)
UNION ALL SELECT 'null_amount', (SELECT count(*) FROM order_items WHERE amount_total IS NULL)
UNION ALL SELECT 'discounted', (SELECT count(*) FROM order_items WHERE amount_total < price_item * quantity)
UNION ALL SELECT 'unknown_customer', (SELECT count(*) FROM sales_orders o WHERE NOT EXISTS
  (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id))
UNION ALL SELECT 'unnormalized_currency', (SELECT count(*) FROM sales_orders
  WHERE currency <> upper(trim(currency)))
UNION ALL SELECT 'null_paid_flag', (SELECT count(*) FROM sales_orders WHERE is_paid IS NULL)
UNION ALL SELECT 'late_order', (SELECT count(*) FROM sales_orders
  WHERE created_at >= CAST(exec_date AS TIMESTAMP) + INTERVAL 48 HOUR)
UNION ALL SELECT 'missing_rate', (SELECT count(*) FROM sales_orders o WHERE is_paid = 1
  AND NOT EXISTS (SELECT 1 FROM fx_rates r WHERE r.rate_date = o.exec_date
                  AND r.currency = upper(trim(o.currency)) AND r.rate IS NOT NULL AND r.rate > 0))
