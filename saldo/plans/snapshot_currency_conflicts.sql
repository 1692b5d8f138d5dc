-- Accounts whose loaded snapshots hold more than one currency value (NULL counts as one).
WITH b AS (SELECT * FROM ft_balance_f QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY file_line DESC) = 1)
SELECT account_rk, count(DISTINCT currency_rk) + max(CASE WHEN currency_rk IS NULL THEN 1 ELSE 0 END) AS currency_count,
       count(*) AS snapshot_count
FROM b GROUP BY account_rk
HAVING count(DISTINCT currency_rk) + max(CASE WHEN currency_rk IS NULL THEN 1 ELSE 0 END) > 1
