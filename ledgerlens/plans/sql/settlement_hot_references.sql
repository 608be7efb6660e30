-- Order references holding at least 1% of the settlement rows with a reference.
WITH c AS (SELECT order_ref, count(*) AS rows FROM gateway_settlements
           WHERE order_ref IS NOT NULL GROUP BY order_ref),
     n AS (SELECT count(*) AS n FROM gateway_settlements WHERE order_ref IS NOT NULL)
SELECT order_ref, rows, CAST(rows AS DOUBLE) / CAST(n AS DOUBLE) AS share
FROM c, n WHERE CAST(rows AS DOUBLE) / CAST(n AS DOUBLE) >= 0.01
