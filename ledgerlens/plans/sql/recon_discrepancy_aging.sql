-- Flagged orders bucketed by days from their latest ledger transaction to 2020-01-31.
WITH ledger AS (
  SELECT t.order_ref, abs(l.amount_foreign) AS amount
  FROM ledger_lines l
  JOIN ledger_transactions t ON t.transaction_id = l.transaction_id
  JOIN ledger_accounts a ON a.account_id = l.account_id
  WHERE a.full_name <> 'Accounts Receivable' AND a.full_name <> 'Deferred Revenue'
), flagged AS (
  SELECT ledger.order_ref, SUM(DISTINCT ledger.amount) - SUM(DISTINCT abs(g.gross)) AS difference
  FROM ledger JOIN gateway_settlements g ON g.order_ref = ledger.order_ref
  GROUP BY ledger.order_ref
  HAVING SUM(DISTINCT ledger.amount) - SUM(DISTINCT abs(g.gross)) <> 0
), aged AS (
  SELECT f.order_ref, f.difference,
         DATE '2020-01-31' - (SELECT max(tran_date) FROM ledger_transactions t
                              WHERE t.order_ref = f.order_ref) AS age
  FROM flagged f
)
SELECT CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            WHEN age <= 180 THEN '91-180' ELSE 'over 180' END AS bucket,
       count(*) AS orders, CAST(sum(abs(difference)) AS DECIMAL(38,2)) AS abs_difference
FROM aged GROUP BY 1
