-- Order totals after trimming and upper-casing references on both sides.
WITH ledger AS (
  SELECT NULLIF(upper(regexp_replace(t.order_ref, '^\s+|\s+$', '', 'g')), '') AS order_ref,
         abs(l.amount_foreign) AS amount
  FROM ledger_lines l
  JOIN ledger_transactions t ON t.transaction_id = l.transaction_id
  JOIN ledger_accounts a ON a.account_id = l.account_id
  WHERE a.full_name <> 'Accounts Receivable' AND a.full_name <> 'Deferred Revenue'
), gateway AS (
  SELECT NULLIF(upper(regexp_replace(order_ref, '^\s+|\s+$', '', 'g')), '') AS order_ref,
         abs(gross) AS gross
  FROM gateway_settlements
), l AS (
  SELECT order_ref, SUM(DISTINCT amount) AS ledger_amount FROM ledger
  WHERE order_ref IS NOT NULL GROUP BY order_ref
), g AS (
  SELECT order_ref, SUM(DISTINCT gross) AS gateway_amount FROM gateway
  WHERE order_ref IS NOT NULL GROUP BY order_ref
)
SELECT l.order_ref, CAST(ledger_amount AS DECIMAL(38,2)) AS ledger_amount,
       CAST(gateway_amount AS DECIMAL(38,2)) AS gateway_amount,
       CAST(ledger_amount - gateway_amount AS DECIMAL(38,2)) AS difference
FROM l JOIN g ON g.order_ref = l.order_ref
