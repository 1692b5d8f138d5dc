-- Loaded account versions valid on 2018-06-30.
SELECT account_rk, data_actual_date, data_actual_end_date, account_number, char_type, currency_rk, currency_code
FROM (SELECT * FROM md_account_d QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY file_line DESC) = 1)
WHERE DATE '2018-06-30' BETWEEN data_actual_date AND data_actual_end_date
