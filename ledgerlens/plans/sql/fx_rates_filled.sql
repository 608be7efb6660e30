-- One usable rate per day and currency, carrying the last own rate forward.
WITH own AS (
  SELECT currency, rate_date, min(rate) AS own_rate FROM fx_rates
  WHERE rate IS NOT NULL AND rate > 0
  GROUP BY currency, rate_date HAVING count(DISTINCT rate) = 1
), span AS (
  SELECT currency, min(rate_date) AS first_day FROM own GROUP BY currency
), days AS (
  SELECT currency, CAST(d AS DATE) AS rate_date FROM (
    SELECT currency, unnest(generate_series(CAST(first_day AS TIMESTAMP),
                                            CAST((SELECT max(rate_date) FROM fx_rates) AS TIMESTAMP),
                                            INTERVAL 1 DAY)) AS d
    FROM span)
), filled AS (
  SELECT d.rate_date, d.currency,
         last_value(o.own_rate IGNORE NULLS) OVER (PARTITION BY d.currency ORDER BY d.rate_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rate,
         o.own_rate IS NULL AS filled
  FROM days d LEFT JOIN own o ON o.currency = d.currency AND o.rate_date = d.rate_date
)
SELECT * FROM filled
