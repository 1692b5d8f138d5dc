-- Posting lines that occur more than once, identical in all five columns.
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, count(*) AS copies
FROM ft_posting_f GROUP BY ALL HAVING count(*) > 1
