-- Accounts valid on 2018-01-31 with no posting on either side in January 2018.
WITH a AS (SELECT * FROM md_account_d QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY file_line DESC) = 1),
posted AS (
  SELECT credit_account_rk AS account_rk FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
  UNION SELECT debet_account_rk FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31')
SELECT account_rk, account_number FROM a
WHERE DATE '2018-01-31' BETWEEN data_actual_date AND data_actual_end_date
  AND account_rk NOT IN (SELECT account_rk FROM posted)
