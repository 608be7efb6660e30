-- Effective fee rate of settled events per currency and booking month.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY psp_reference
                                 ORDER BY batch_number DESC, source_file DESC) AS rn
    FROM gateway_settlements) WHERE rn = 1
)
SELECT currency, CAST(date_trunc('month', booking_time) AS DATE) AS month, count(*) AS settled,
       CAST(sum(gross) AS DECIMAL(38,2)) AS gross_total, CAST(sum(fee) AS DECIMAL(38,2)) AS fee_total,
       CAST(sum(fee) AS DOUBLE) / CAST(sum(gross) AS DOUBLE) AS fee_rate
FROM latest WHERE record_type = 'Settled' AND currency IS NOT NULL AND gross > 0
GROUP BY 1, 2
