-- Every order reference with the side(s) it appears on and its totals.
WITH ledger AS (
  SELECT t.order_ref, abs(l.amount_foreign) AS amount
  FROM ledger_lines l
  JOIN ledger_transactions t ON t.transaction_id = l.transaction_id
  JOIN ledger_accounts a ON a.account_id = l.account_id
  WHERE a.full_name <> 'Accounts Receivable' AND a.full_name <> 'Deferred Revenue'
), l AS (
  SELECT order_ref, SUM(DISTINCT amount) AS ledger_amount FROM ledger
  WHERE order_ref IS NOT NULL GROUP BY order_ref
), g AS (
  SELECT order_ref, SUM(DISTINCT abs(gross)) AS gateway_amount FROM gateway_settlements
  WHERE order_ref IS NOT NULL GROUP BY order_ref
)
SELECT coalesce(l.order_ref, g.order_ref) AS order_ref,
       CASE WHEN l.order_ref IS NOT NULL AND g.order_ref IS NOT NULL THEN 'both'
            WHEN l.order_ref IS NOT NULL THEN 'ledger_only' ELSE 'gateway_only' END AS status,
       CAST(ledger_amount AS DECIMAL(38,2)) AS ledger_amount,
       CAST(gateway_amount AS DECIMAL(38,2)) AS gateway_amount,
       CAST(ledger_amount - gateway_amount AS DECIMAL(38,2)) AS difference
FROM l FULL OUTER JOIN g ON g.order_ref = l.order_ref
