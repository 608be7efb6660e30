-- Orders per month of order date, those arriving 48 hours or more late, and the longest delay.
SELECT CAST(date_trunc('month', exec_date) AS DATE) AS month, count(*) AS orders,
       count(*) FILTER (WHERE created_at >= CAST(exec_date AS TIMESTAMP) + INTERVAL 48 HOUR) AS late_orders,
       CAST(count(*) FILTER (WHERE created_at >= CAST(exec_date AS TIMESTAMP) + INTERVAL 48 HOUR) AS DOUBLE)
         / count(*) AS late_share,
       CAST(max(floor(epoch(created_at - CAST(exec_date AS TIMESTAMP)) / 86400)) AS INTEGER) AS max_delay_days
FROM sales_orders GROUP BY 1
