-- Diagnosed discrepancies per month of the order's first gateway booking.
WITH ledger AS (
  SELECT t.order_ref, abs(l.amount_foreign) AS amount
  FROM ledger_lines l
  JOIN ledger_transactions t ON t.transaction_id = l.transaction_id
  JOIN ledger_accounts a ON a.account_id = l.account_id
  WHERE a.full_name <> 'Accounts Receivable' AND a.full_name <> 'Deferred Revenue'
), totals AS (
  SELECT ledger.order_ref,
         SUM(DISTINCT ledger.amount) AS ledger_amount,
         SUM(DISTINCT ledger.amount) - SUM(DISTINCT abs(g.gross)) AS difference
  FROM ledger JOIN gateway_settlements g ON g.order_ref = ledger.order_ref
  GROUP BY ledger.order_ref
), gw AS (
  SELECT order_ref, SUM(DISTINCT abs(fee)) AS fees, SUM(DISTINCT abs(net)) AS nets,
         min(booking_time) AS first_booking
  FROM gateway_settlements GROUP BY order_ref
), diagnosed AS (
  SELECT t.order_ref, t.difference, gw.first_booking,
         CASE WHEN t.ledger_amount = gw.fees THEN 'fee_only'
              WHEN t.ledger_amount = gw.nets THEN 'net_only'
              ELSE 'other' END AS diagnosis
  FROM totals t LEFT JOIN gw ON gw.order_ref = t.order_ref
  WHERE t.difference <> 0
)
SELECT CAST(date_trunc('month', first_booking) AS DATE) AS month, diagnosis,
       count(*) AS breaks, CAST(sum(abs(difference)) AS DECIMAL(38,2)) AS abs_difference
FROM diagnosed GROUP BY 1, 2
