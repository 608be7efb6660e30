-- Settled payments that share no reference with a ledger payment, and the only entry that fits each.
WITH events AS (
  SELECT * FROM gateway_settlements
  QUALIFY row_number() OVER (PARTITION BY psp_reference ORDER BY batch_number DESC, source_file DESC) = 1
), settled AS (
  SELECT psp_reference, order_ref, currency, gross, CAST(booking_time AS DATE) AS day,
         nullif(upper(regexp_replace(order_ref, '^\s+|\s+$', '', 'g')), '') AS ref
  FROM events WHERE record_type = 'Settled'
), lines AS (SELECT DISTINCT ON (transaction_id, line_id) * FROM ledger_lines
), entries AS (
  SELECT t.transaction_id, t.transaction_type, t.tran_date, c.symbol, a.amount,
         nullif(upper(regexp_replace(t.order_ref, '^\s+|\s+$', '', 'g')), '') AS ref
  FROM ledger_transactions t
  LEFT JOIN ledger_currencies c ON c.currency_id = t.currency_id
  LEFT JOIN (SELECT l.transaction_id, -sum(l.amount_foreign) AS amount
             FROM lines l JOIN ledger_accounts x ON x.account_id = l.account_id AND x.account_type = 'AcctRec'
             GROUP BY l.transaction_id) a ON a.transaction_id = t.transaction_id
  WHERE t.transaction_type IN ('Payment', 'Journal')
), open_events AS (
  SELECT * FROM settled s
  WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE e.transaction_type = 'Payment' AND e.ref = s.ref)
), open_entries AS (
  SELECT * FROM entries e WHERE NOT EXISTS (SELECT 1 FROM settled s WHERE s.ref = e.ref)
), pairs AS (
  SELECT o.psp_reference, e.transaction_id,
         count(*) OVER (PARTITION BY o.psp_reference) AS candidates, count(*) OVER (PARTITION BY e.transaction_id) AS rivals
  FROM open_events o
  JOIN open_entries e ON e.amount = o.gross AND e.symbol = o.currency AND abs(date_diff('day', e.tran_date, o.day)) <= 3
)
SELECT o.psp_reference, o.order_ref, o.currency, o.gross, coalesce(max(p.candidates), 0) AS candidates,
       max(CASE WHEN p.candidates = 1 AND p.rivals = 1 THEN p.transaction_id END) AS transaction_id
FROM open_events o LEFT JOIN pairs p ON p.psp_reference = o.psp_reference
GROUP BY ALL
