-- Ledger lines on non-offsetting accounts with their transaction's attributes.
SELECT t.order_ref, t.transaction_id, t.transaction_type, t.currency_id, l.amount_foreign
FROM ledger_lines l
JOIN ledger_transactions t ON t.transaction_id = l.transaction_id
JOIN ledger_accounts a ON a.account_id = l.account_id
WHERE a.full_name <> 'Accounts Receivable' AND a.full_name <> 'Deferred Revenue'
