WITH steps AS (
    SELECT oper_date, debet_account_rk AS payer, credit_account_rk AS payee, count(*) AS n
    FROM ft_posting_f WHERE debet_amount > 0 AND debet_account_rk != credit_account_rk GROUP BY ALL
)
SELECT x.oper_date, x.payer AS first_rk, y.payer AS second_rk, z.payer AS third_rk,
       x.n + y.n + z.n AS postings, least(x.n, y.n, z.n) AS full_turns
FROM steps x
JOIN steps y ON y.oper_date = x.oper_date AND y.payer = x.payee
JOIN steps z ON z.oper_date = x.oper_date AND z.payer = y.payee AND z.payee = x.payer
WHERE x.payer < y.payer AND x.payer < z.payer
