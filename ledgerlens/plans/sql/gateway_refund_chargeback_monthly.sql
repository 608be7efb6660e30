-- Monthly settled, refunded and charged-back amounts per currency.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY psp_reference
                                 ORDER BY batch_number DESC, source_file DESC) AS rn
    FROM gateway_settlements) WHERE rn = 1
), m AS (
  SELECT currency, CAST(date_trunc('month', booking_time) AS DATE) AS month,
         CAST(coalesce(sum(gross) FILTER (WHERE record_type = 'Settled'), 0) AS DECIMAL(38,2)) AS settled_gross,
         CAST(coalesce(abs(sum(gross) FILTER (WHERE record_type = 'Refunded')), 0) AS DECIMAL(38,2)) AS refunded,
         count(*) FILTER (WHERE record_type = 'Chargeback') AS chargebacks,
         CAST(coalesce(abs(sum(gross) FILTER (WHERE record_type = 'Chargeback')), 0) AS DECIMAL(38,2)) AS charged_back
  FROM latest WHERE currency IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN settled_gross <> 0
               THEN CAST(refunded AS DOUBLE) / CAST(settled_gross AS DOUBLE) END AS refund_ratio
FROM m
