-- One-to-one pairing of bank receipts with settled nets: equal values are numbered on
-- each side and the k-th copy on one side pairs with the k-th copy on the other.
WITH lines AS (
  SELECT DISTINCT ON (transaction_id, line_id) * FROM ledger_lines
), led AS (
  SELECT t.order_ref, abs(l.amount_foreign) AS v
  FROM lines l
  JOIN ledger_transactions t ON t.transaction_id = l.transaction_id
  JOIN ledger_accounts a ON a.account_id = l.account_id
  WHERE t.transaction_type = 'Payment' AND t.order_ref IS NOT NULL
    AND a.account_type = 'Bank' AND l.amount_foreign IS NOT NULL
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY psp_reference
                                 ORDER BY batch_number DESC, source_file DESC) AS rn
    FROM gateway_settlements) WHERE rn = 1
), gw AS (
  SELECT order_ref, abs(net) AS v FROM latest
  WHERE record_type = 'Settled' AND order_ref IS NOT NULL AND net IS NOT NULL
), l AS (
  SELECT order_ref, v, row_number() OVER (PARTITION BY order_ref, v) AS k FROM led
), g AS (
  SELECT order_ref, v, row_number() OVER (PARTITION BY order_ref, v) AS k FROM gw
), j AS (
  SELECT coalesce(l.order_ref, g.order_ref) AS order_ref, l.v AS lv, g.v AS gv
  FROM l FULL OUTER JOIN g ON g.order_ref = l.order_ref AND g.v = l.v AND g.k = l.k
)
SELECT order_ref,
       count(lv) AS ledger_count, count(gv) AS gateway_count,
       count(*) FILTER (WHERE lv IS NOT NULL AND gv IS NOT NULL) AS matched,
       CAST(coalesce(sum(lv) FILTER (WHERE gv IS NULL), 0) AS DECIMAL(38,2)) AS unmatched_ledger,
       CAST(coalesce(sum(gv) FILTER (WHERE lv IS NULL), 0) AS DECIMAL(38,2)) AS unmatched_gateway
FROM j GROUP BY order_ref
