-- Posting sides (any date) whose account has no loaded version valid that day.
WITH a AS (SELECT * FROM md_account_d QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY file_line DESC) = 1),
s AS (
  SELECT oper_date, credit_account_rk AS account_rk, 'credit' AS side, CAST(credit_amount AS DECIMAL(23,8)) AS amount FROM ft_posting_f
  UNION ALL
  SELECT oper_date, debet_account_rk, 'debit', CAST(debet_amount AS DECIMAL(23,8)) FROM ft_posting_f)
SELECT oper_date, account_rk, side, count(*) AS posting_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,8)) AS amount
FROM s
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.account_rk = s.account_rk
                  AND s.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date)
GROUP BY ALL
