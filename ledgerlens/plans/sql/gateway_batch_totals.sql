-- Per export file, batch and currency: rows and amount totals, exact repeats dropped.
SELECT source_file, batch_number, currency, count(*) AS rows,
       CAST(sum(gross) AS DECIMAL(38,2)) AS gross_total, CAST(sum(fee) AS DECIMAL(38,2)) AS fee_total,
       CAST(sum(net) AS DECIMAL(38,2)) AS net_total
FROM (SELECT DISTINCT * FROM gateway_settlements) GROUP BY 1, 2, 3
