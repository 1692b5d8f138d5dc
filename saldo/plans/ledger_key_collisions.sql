-- First-order keys carrying several second-order accounts, and the one the load keeps.
SELECT ledger1_account, start_date, count(DISTINCT ledger_account) AS ledger_accounts,
       arg_max(ledger_account, file_line) AS survivor
FROM md_ledger_account_s GROUP BY ALL HAVING count(DISTINCT ledger_account) > 1
