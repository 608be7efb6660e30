-- Shop item total vs ledger receivable (invoices) vs gateway settled gross per paid order.
WITH items AS (
  SELECT order_id, sum(amount_total) AS shop_amount
  FROM (SELECT DISTINCT ON (item_id) * FROM order_items) GROUP BY order_id
), lines AS (
  SELECT DISTINCT ON (transaction_id, line_id) * FROM ledger_lines
), led AS (
  SELECT t.order_ref, sum(l.amount_foreign) AS ledger_amount
  FROM lines l
  JOIN ledger_transactions t ON t.transaction_id = l.transaction_id
  JOIN ledger_accounts a ON a.account_id = l.account_id
  WHERE t.transaction_type = 'Invoice' AND a.account_type = 'AcctRec'
  GROUP BY t.order_ref
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY psp_reference
                                 ORDER BY batch_number DESC, source_file DESC) AS rn
    FROM gateway_settlements) WHERE rn = 1
), gw AS (
  SELECT order_ref, sum(gross) AS gateway_amount FROM latest
  WHERE record_type = 'Settled' GROUP BY order_ref
)
SELECT o.order_id, o.order_ref,
       CAST(i.shop_amount AS DECIMAL(38,2)) AS shop_amount,
       CAST(led.ledger_amount AS DECIMAL(38,2)) AS ledger_amount,
       CAST(gw.gateway_amount AS DECIMAL(38,2)) AS gateway_amount,
       CASE WHEN led.ledger_amount IS NULL THEN 'missing_ledger'
            WHEN gw.gateway_amount IS NULL THEN 'missing_gateway'
            WHEN i.shop_amount IS NULL OR i.shop_amount <> led.ledger_amount
                 OR i.shop_amount <> gw.gateway_amount
                 OR led.ledger_amount <> gw.gateway_amount THEN 'amount_differs'
            ELSE 'matched' END AS status
FROM sales_orders o
LEFT JOIN items i ON i.order_id = o.order_id
LEFT JOIN led ON led.order_ref = o.order_ref
LEFT JOIN gw ON gw.order_ref = o.order_ref
WHERE o.is_paid = 1
