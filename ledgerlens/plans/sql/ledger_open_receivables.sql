-- Orders whose receivable postings up to the end of 2019 don't cancel out.
WITH heads AS (
  SELECT t.*, c.symbol FROM ledger_transactions t LEFT JOIN ledger_currencies c ON c.currency_id = t.currency_id
  WHERE t.order_ref IS NOT NULL AND t.tran_date <= DATE '2019-12-31'
), balances AS (
  SELECT h.order_ref, sum(l.amount_foreign) AS balance
  FROM heads h JOIN (SELECT DISTINCT ON (transaction_id, line_id) * FROM ledger_lines) l ON l.transaction_id = h.transaction_id
  JOIN ledger_accounts a ON a.account_id = l.account_id AND a.account_type = 'AcctRec'
  GROUP BY h.order_ref HAVING sum(l.amount_foreign) <> 0
)
SELECT h.order_ref, CASE WHEN count(DISTINCT h.symbol) = 1 THEN min(h.symbol) END AS currency,
       CAST(any_value(b.balance) AS DECIMAL(38,2)) AS balance, min(h.tran_date) AS open_since,
       CAST(DATE '2019-12-31' - min(h.tran_date) AS INTEGER) AS age_days
FROM heads h JOIN balances b ON b.order_ref = h.order_ref GROUP BY h.order_ref
