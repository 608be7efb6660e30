-- Transactions whose distinct lines do not net to zero, have NULL amounts, or have no lines.
WITH lines AS (
  SELECT DISTINCT ON (transaction_id, line_id) * FROM ledger_lines
), per_tx AS (
  SELECT t.transaction_id, t.order_ref, t.transaction_type,
         count(l.line_id) AS line_count,
         count(*) FILTER (WHERE l.line_id IS NOT NULL AND l.amount_foreign IS NULL) AS null_amounts,
         CAST(coalesce(sum(l.amount_foreign), 0) AS DECIMAL(38,2)) AS balance
  FROM ledger_transactions t LEFT JOIN lines l ON l.transaction_id = t.transaction_id
  GROUP BY t.transaction_id, t.order_ref, t.transaction_type
)
SELECT * FROM per_tx WHERE balance <> 0 OR null_amounts > 0 OR line_count = 0
