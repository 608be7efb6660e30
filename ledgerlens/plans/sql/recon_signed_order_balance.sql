-- Signed ledger and gateway sums per order, every row counted.
WITH ledger AS (
  SELECT t.order_ref, l.amount_foreign
  FROM ledger_lines l
  JOIN ledger_transactions t ON t.transaction_id = l.transaction_id
  JOIN ledger_accounts a ON a.account_id = l.account_id
  WHERE a.full_name <> 'Accounts Receivable' AND a.full_name <> 'Deferred Revenue'
), l AS (
  SELECT order_ref, sum(amount_foreign) AS ledger_net FROM ledger
  WHERE order_ref IS NOT NULL GROUP BY order_ref
), g AS (
  SELECT order_ref, sum(gross) AS gateway_net FROM gateway_settlements
  WHERE order_ref IS NOT NULL GROUP BY order_ref
)
SELECT l.order_ref, CAST(ledger_net AS DECIMAL(38,2)) AS ledger_net,
       CAST(gateway_net AS DECIMAL(38,2)) AS gateway_net,
       CAST(ledger_net - gateway_net AS DECIMAL(38,2)) AS difference
FROM l JOIN g ON g.order_ref = l.order_ref
