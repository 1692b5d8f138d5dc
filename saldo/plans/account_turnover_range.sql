-- Daily account turnover for 2018-01-01..2018-01-31, stated per side and converted at the rate in force.
WITH bal_l AS (
  SELECT * FROM ft_balance_f QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY file_line DESC) = 1),
rate_l AS (
  SELECT * FROM md_exchange_rate_d QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY file_line DESC) = 1),
cur AS (SELECT account_rk, min(currency_rk) AS currency_rk FROM bal_l GROUP BY account_rk),
p AS (SELECT * FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'),
cs AS (SELECT oper_date, credit_account_rk AS account_rk, sum(CAST(credit_amount AS DECIMAL(23,8))) AS c FROM p GROUP BY ALL),
ds AS (SELECT oper_date, debet_account_rk AS account_rk, sum(CAST(debet_amount AS DECIMAL(23,8))) AS d FROM p GROUP BY ALL),
aa AS (SELECT oper_date, account_rk FROM cs UNION SELECT oper_date, account_rk FROM ds),
t AS (
  SELECT aa.oper_date AS on_date, aa.account_rk,
         CAST(coalesce(cs.c, 0) AS DECIMAL(23,8)) AS c, CAST(coalesce(ds.d, 0) AS DECIMAL(23,8)) AS d
  FROM aa LEFT JOIN cs USING (oper_date, account_rk) LEFT JOIN ds USING (oper_date, account_rk))
SELECT t.on_date, t.account_rk,
       t.c AS credit_amount,
       CAST(t.c * CAST(coalesce(r.reduced_cource, 1) AS DECIMAL(14,8)) AS DECIMAL(23,8)) AS credit_amount_rub,
       t.d AS debet_amount,
       CAST(t.d * CAST(coalesce(r.reduced_cource, 1) AS DECIMAL(14,8)) AS DECIMAL(23,8)) AS debet_amount_rub
FROM t LEFT JOIN cur USING (account_rk)
LEFT JOIN rate_l r ON r.currency_rk = cur.currency_rk
  AND t.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
