-- Loaded account versions whose type is not exactly Cyrillic A or Cyrillic PE.
SELECT account_rk, data_actual_date, char_type
FROM (SELECT * FROM md_account_d QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY file_line DESC) = 1)
WHERE char_type IS NULL OR char_type NOT IN ('А', 'П')
