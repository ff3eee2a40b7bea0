SELECT oper_date AS on_date, account_rk, count(*) AS legs
FROM (SELECT oper_date, unnest([credit_account_rk, debet_account_rk]) AS account_rk FROM ft_posting_f)
WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31' GROUP BY ALL
