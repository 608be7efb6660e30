-- Paid shop orders with no gateway row, comparing trimmed upper-case references.
SELECT o.order_id, o.order_ref, o.exec_date, o.currency, o.customer_id
FROM sales_orders o
WHERE o.is_paid = 1
  AND NOT EXISTS (
    SELECT 1 FROM gateway_settlements g
    WHERE g.order_ref IS NOT NULL
      AND upper(regexp_replace(g.order_ref, '^\s+|\s+$', '', 'g'))
        = upper(regexp_replace(o.order_ref, '^\s+|\s+$', '', 'g')))
