-- One order's unsigned gateway amounts.
SELECT order_ref, abs(net) AS net, abs(fee) AS fee, abs(gross) AS gross
FROM gateway_settlements
WHERE order_ref = 'R999999999'
ORDER BY order_ref
