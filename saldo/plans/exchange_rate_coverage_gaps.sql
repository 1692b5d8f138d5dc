-- (currency, day) of 2018 with no loaded rate in force, for currencies that have rates.
WITH r AS (SELECT * FROM md_exchange_rate_d QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY file_line DESC) = 1),
days AS (SELECT CAST(d AS DATE) AS on_date FROM range(DATE '2018-01-01', DATE '2019-01-01', INTERVAL 1 DAY) g(d)),
cal AS (SELECT DISTINCT c.currency_rk, days.on_date FROM (SELECT DISTINCT currency_rk FROM r) c, days)
SELECT cal.currency_rk, cal.on_date FROM cal
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.currency_rk = cal.currency_rk
                  AND cal.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date)
