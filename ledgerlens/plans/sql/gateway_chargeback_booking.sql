-- Chargebacks per order beside the losses booked for them.
WITH sides AS (
  SELECT order_ref, 1 AS chargebacks, abs(gross) AS charged_back, 0 AS booked_loss
  FROM (SELECT * FROM gateway_settlements
        QUALIFY row_number() OVER (PARTITION BY psp_reference ORDER BY batch_number DESC, source_file DESC) = 1)
  WHERE record_type = 'Chargeback'
  UNION ALL
  SELECT j.order_ref, 0, 0, j.amount_foreign
  FROM (SELECT DISTINCT ON (adjustment_id, line_id) * FROM ledger_adjustments) j
  JOIN ledger_accounts a ON a.account_id = j.account_id AND a.full_name = 'Chargeback Losses'
), totals AS (
  SELECT nullif(upper(regexp_replace(order_ref, '^\s+|\s+$', '', 'g')), '') AS order_ref, CAST(sum(chargebacks) AS BIGINT) AS chargebacks,
         CAST(coalesce(sum(charged_back), 0) AS DECIMAL(38,2)) AS charged_back, CAST(coalesce(sum(booked_loss), 0) AS DECIMAL(38,2)) AS booked_loss
  FROM sides GROUP BY 1
)
SELECT *, CAST(charged_back - booked_loss AS DECIMAL(38,2)) AS open_amount,
       CASE WHEN order_ref IS NULL THEN 'no_reference' WHEN chargebacks = 0 THEN 'no_chargeback' WHEN booked_loss = 0 THEN 'not_booked'
            WHEN charged_back = booked_loss THEN 'booked' ELSE 'differs' END AS status
FROM totals
