-- Count of ledger rows breaking each data rule.
WITH lines AS (
  SELECT DISTINCT ON (transaction_id, line_id) * FROM ledger_lines
), unbalanced AS (
  SELECT t.transaction_id
  FROM ledger_transactions t LEFT JOIN lines l ON l.transaction_id = t.transaction_id
  GROUP BY t.transaction_id
  HAVING coalesce(sum(l.amount_foreign), 0) <> 0
      OR count(*) FILTER (WHERE l.line_id IS NOT NULL AND l.amount_foreign IS NULL) > 0
      OR count(l.line_id) = 0
)
SELECT 'repeated_line' AS rule,
       (SELECT count(*) FROM ledger_lines) - (SELECT count(*) FROM lines) AS rows
UNION ALL SELECT 'orphan_line', (SELECT count(*) FROM ledger_lines l WHERE NOT EXISTS
  (SELECT 1 FROM ledger_transactions t WHERE t.transaction_id = l.transaction_id))
UNION ALL SELECT 'null_account', (SELECT count(*) FROM ledger_lines WHERE account_id IS NULL)
UNION ALL SELECT 'unknown_account', (SELECT count(*) FROM ledger_lines l WHERE account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ledger_accounts a WHERE a.account_id = l.account_id))
UNION ALL SELECT 'null_amount', (SELECT count(*) FROM ledger_lines WHERE amount_foreign IS NULL)
UNION ALL SELECT 'null_currency', (SELECT count(*) FROM ledger_transactions WHERE currency_id IS NULL)
UNION ALL SELECT 'unknown_currency', (SELECT count(*) FROM ledger_transactions t
  WHERE currency_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ledger_currencies c
    WHERE c.currency_id = t.currency_id AND c.symbol IS NOT NULL))
UNION ALL SELECT 'missing_order_ref', (SELECT count(*) FROM ledger_transactions
  WHERE transaction_type <> 'Journal' AND order_ref IS NULL)
UNION ALL SELECT 'unbalanced', (SELECT count(*) FROM unbalanced)
