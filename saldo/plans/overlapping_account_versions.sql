-- Pairs of loaded versions of one account sharing a valid day.
WITH a AS (SELECT * FROM md_account_d QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY file_line DESC) = 1)
SELECT x.account_rk, x.data_actual_date AS first_start, y.data_actual_date AS second_start
FROM a x JOIN a y ON x.account_rk = y.account_rk AND x.data_actual_date < y.data_actual_date
WHERE x.data_actual_end_date IS NOT NULL AND y.data_actual_end_date IS NOT NULL
  AND x.data_actual_date <= x.data_actual_end_date AND y.data_actual_date <= y.data_actual_end_date
  AND y.data_actual_date <= x.data_actual_end_date
