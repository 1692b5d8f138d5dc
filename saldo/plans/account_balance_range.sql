-- Daily balances for 2018-01-01..2018-01-31 from the 2017-12-31 seed, stated directly:
-- on each valid typed day, the balance is the signed turnover since the last day without a
-- valid typed version (plus the seed when there was no such day since the range start).
WITH bal_l AS (
  SELECT * FROM ft_balance_f QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY file_line DESC) = 1),
rate_l AS (
  SELECT * FROM md_exchange_rate_d QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY file_line DESC) = 1),
acc_l AS (
  SELECT * FROM md_account_d QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY file_line DESC) = 1),
cur AS (SELECT account_rk, min(currency_rk) AS currency_rk FROM bal_l GROUP BY account_rk),
seed AS (
  SELECT b.account_rk, CAST(b.balance_out AS DECIMAL(23,8)) AS s,
         CAST(CAST(b.balance_out AS DECIMAL(23,8)) * CAST(coalesce(r.reduced_cource, 1) AS DECIMAL(14,8)) AS DECIMAL(23,8)) AS s_rub
  FROM bal_l b LEFT JOIN rate_l r ON r.currency_rk = b.currency_rk
    AND b.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
  WHERE b.on_date = DATE '2017-12-31'),
p AS (SELECT * FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'),
legs AS (
  SELECT oper_date AS on_date, credit_account_rk AS account_rk, CAST(credit_amount AS DECIMAL(23,8)) AS c, CAST(NULL AS DECIMAL(23,8)) AS d FROM p
  UNION ALL
  SELECT oper_date, debet_account_rk, NULL, CAST(debet_amount AS DECIMAL(23,8)) FROM p),
t0 AS (SELECT on_date, account_rk, CAST(coalesce(sum(c), 0) AS DECIMAL(23,8)) AS c, CAST(coalesce(sum(d), 0) AS DECIMAL(23,8)) AS d FROM legs GROUP BY ALL),
t AS (
  SELECT t0.*, CAST(t0.c * CAST(coalesce(r.reduced_cource, 1) AS DECIMAL(14,8)) AS DECIMAL(23,8)) AS c_rub,
         CAST(t0.d * CAST(coalesce(r.reduced_cource, 1) AS DECIMAL(14,8)) AS DECIMAL(23,8)) AS d_rub
  FROM t0 LEFT JOIN cur USING (account_rk)
  LEFT JOIN rate_l r ON r.currency_rk = cur.currency_rk AND t0.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date),
days AS (SELECT CAST(d AS DATE) AS on_date FROM range(DATE '2018-01-01', DATE '2018-02-01', INTERVAL 1 DAY) g(d)),
valid AS (
  SELECT a.account_rk, days.on_date,
         CASE a.char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END AS sgn
  FROM acc_l a JOIN days ON days.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date),
brk AS (
  SELECT v.account_rk, v.on_date, v.sgn,
         (SELECT max(g.on_date) FROM days g WHERE g.on_date <= v.on_date
            AND NOT EXISTS (SELECT 1 FROM valid x WHERE x.account_rk = v.account_rk AND x.on_date = g.on_date AND x.sgn IS NOT NULL)) AS last_break
  FROM valid v),
run AS (
  SELECT b.account_rk, b.on_date, b.sgn, b.last_break,
         sum(x.sgn * (coalesce(t.d, 0) - coalesce(t.c, 0))) AS flow,
         sum(x.sgn * (coalesce(t.d_rub, 0) - coalesce(t.c_rub, 0))) AS flow_rub
  FROM brk b
  JOIN valid x ON x.account_rk = b.account_rk AND x.on_date <= b.on_date
    AND x.on_date > coalesce(b.last_break, DATE '2017-12-31')
  LEFT JOIN t ON t.account_rk = x.account_rk AND t.on_date = x.on_date
  WHERE b.sgn IS NOT NULL
  GROUP BY ALL)
SELECT v.on_date, v.account_rk,
       CAST(CASE WHEN v.sgn IS NOT NULL THEN r.flow + CASE WHEN r.last_break IS NULL THEN coalesce(s.s, 0) ELSE 0 END END AS DECIMAL(23,8)) AS balance_out,
       CAST(CASE WHEN v.sgn IS NOT NULL THEN r.flow_rub + CASE WHEN r.last_break IS NULL THEN coalesce(s.s_rub, 0) ELSE 0 END END AS DECIMAL(23,8)) AS balance_out_rub
FROM valid v
LEFT JOIN run r ON r.account_rk = v.account_rk AND r.on_date = v.on_date
LEFT JOIN seed s ON s.account_rk = v.account_rk
