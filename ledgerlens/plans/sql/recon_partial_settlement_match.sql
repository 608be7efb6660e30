-- Whether one event, or a pair of different events, accounts for a flagged order's ledger amount.
-- Pairs are enumerated here on purpose: this is the brute-force statement of the rule.
WITH ledger AS (
  SELECT t.order_ref, abs(l.amount_foreign) AS amount
  FROM ledger_lines l
  JOIN ledger_transactions t ON t.transaction_id = l.transaction_id
  JOIN ledger_accounts a ON a.account_id = l.account_id
  WHERE a.full_name <> 'Accounts Receivable' AND a.full_name <> 'Deferred Revenue'
), flagged AS (
  SELECT ledger.order_ref, CAST(SUM(DISTINCT ledger.amount) AS DECIMAL(38,2)) AS ledger_amount
  FROM ledger JOIN gateway_settlements g ON g.order_ref = ledger.order_ref
  GROUP BY ledger.order_ref
  HAVING SUM(DISTINCT ledger.amount) - SUM(DISTINCT abs(g.gross)) <> 0
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY psp_reference
                                 ORDER BY batch_number DESC, source_file DESC) AS rn
    FROM gateway_settlements) WHERE rn = 1
), cand AS (
  SELECT psp_reference AS id, order_ref, abs(gross) AS v FROM latest
  WHERE order_ref IS NOT NULL AND gross IS NOT NULL
)
SELECT f.order_ref, f.ledger_amount,
       (SELECT count(*) FROM cand c WHERE c.order_ref = f.order_ref) AS candidates,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM cand c WHERE c.order_ref = f.order_ref
                                AND c.v = f.ledger_amount) THEN 1
                 WHEN EXISTS (SELECT 1 FROM cand a JOIN cand b
                                ON a.order_ref = b.order_ref AND a.id < b.id
                              WHERE a.order_ref = f.order_ref
                                AND a.v + b.v = f.ledger_amount) THEN 2 END AS INTEGER) AS rows_needed
FROM flagged f
