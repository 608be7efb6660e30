-- One order's unsigned ledger line amounts.
SELECT t.order_ref, abs(l.amount_foreign) AS ledger_amount
FROM ledger_lines l
JOIN ledger_transactions t ON t.transaction_id = l.transaction_id
JOIN ledger_accounts a ON a.account_id = l.account_id
WHERE a.full_name <> 'Accounts Receivable' AND a.full_name <> 'Deferred Revenue'
  AND t.order_ref = 'R999999999'
ORDER BY t.order_ref
