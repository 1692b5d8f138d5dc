-- Days outside 2018 with postings: count and exact debit sum.
SELECT oper_date, count(*) AS postings,
       CAST(coalesce(sum(CAST(debet_amount AS DECIMAL(23,8))), 0) AS DECIMAL(38,8)) AS debet_amount
FROM ft_posting_f WHERE oper_date < DATE '2018-01-01' OR oper_date > DATE '2018-12-31'
GROUP BY oper_date
