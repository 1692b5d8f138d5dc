-- Account-number prefixes that match no loaded ledger account (or are not numbers).
WITH a AS (SELECT * FROM md_account_d QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY file_line DESC) = 1),
l AS (SELECT * FROM md_ledger_account_s QUALIFY row_number() OVER (PARTITION BY ledger1_account, start_date ORDER BY file_line DESC) = 1),
p AS (SELECT left(account_number, 5) AS prefix, count(DISTINCT account_rk) AS account_count
      FROM a WHERE account_number IS NOT NULL GROUP BY 1)
SELECT prefix, account_count FROM p
WHERE TRY_CAST(prefix AS INTEGER) IS NULL
   OR TRY_CAST(prefix AS INTEGER) NOT IN (SELECT ledger_account FROM l WHERE ledger_account IS NOT NULL)
