-- The 25 flagged orders with the smallest MD5 of 'audit:' || order_ref.
WITH ledger AS (
  SELECT t.order_ref, abs(l.amount_foreign) AS amount
  FROM ledger_lines l
  JOIN ledger_transactions t ON t.transaction_id = l.transaction_id
  JOIN ledger_accounts a ON a.account_id = l.account_id
  WHERE a.full_name <> 'Accounts Receivable' AND a.full_name <> 'Deferred Revenue'
), totals AS (
  SELECT ledger.order_ref,
         CAST(SUM(DISTINCT ledger.amount) AS DECIMAL(38,2)) AS ledger_amount,
         CAST(SUM(DISTINCT abs(g.gross)) AS DECIMAL(38,2)) AS gateway_amount,
         CAST(SUM(DISTINCT ledger.amount) - SUM(DISTINCT abs(g.gross)) AS DECIMAL(38,2)) AS difference
  FROM ledger JOIN gateway_settlements g ON g.order_ref = ledger.order_ref
  GROUP BY ledger.order_ref
)
SELECT * FROM totals WHERE difference <> 0
ORDER BY md5('audit:' || order_ref), order_ref
LIMIT 25
