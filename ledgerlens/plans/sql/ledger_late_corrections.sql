-- Transactions modified at or after midnight of the next month's 1st plus 5 days.
WITH c AS (
  SELECT *, CAST(date_trunc('month', tran_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP)
              AS close_at
  FROM ledger_transactions
)
SELECT transaction_id, order_ref, transaction_type, tran_date, last_modified,
       CAST(floor(epoch(last_modified - close_at) / 86400) AS INTEGER) AS days_late
FROM c WHERE last_modified >= close_at
