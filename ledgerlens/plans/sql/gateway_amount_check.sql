-- Distinct rows with a missing amount or with net different from gross - fee.
WITH d AS (SELECT DISTINCT * FROM gateway_settlements)
SELECT psp_reference, source_file,
       CASE WHEN gross IS NULL OR fee IS NULL OR net IS NULL THEN 'missing_amount'
            ELSE 'net_mismatch' END AS issue
FROM d WHERE gross IS NULL OR fee IS NULL OR net IS NULL OR net <> gross - fee
