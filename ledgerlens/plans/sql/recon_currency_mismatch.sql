-- Orders on both sides whose sets of currency codes differ.
WITH ledger AS (
  SELECT t.order_ref, c.symbol
  FROM ledger_lines l
  JOIN ledger_transactions t ON t.transaction_id = l.transaction_id
  JOIN ledger_accounts a ON a.account_id = l.account_id
  LEFT JOIN ledger_currencies c ON c.currency_id = t.currency_id
  WHERE a.full_name <> 'Accounts Receivable' AND a.full_name <> 'Deferred Revenue'
    AND t.order_ref IS NOT NULL
), l AS (
  SELECT order_ref,
         coalesce(list_sort(list(DISTINCT symbol) FILTER (WHERE symbol IS NOT NULL)), []) AS codes
  FROM ledger GROUP BY order_ref
), g AS (
  SELECT order_ref,
         coalesce(list_sort(list(DISTINCT currency) FILTER (WHERE currency IS NOT NULL)), []) AS codes
  FROM gateway_settlements WHERE order_ref IS NOT NULL GROUP BY order_ref
)
SELECT l.order_ref, l.codes AS ledger_currencies, g.codes AS gateway_currencies
FROM l JOIN g ON g.order_ref = l.order_ref
WHERE l.codes <> g.codes
