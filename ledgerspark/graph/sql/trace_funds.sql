WITH RECURSIVE transfers AS (
    FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31' AND debet_amount > 0
), chains AS (
    SELECT credit_account_rk AS account_rk, oper_date AS reached, 1 AS steps
    FROM transfers WHERE debet_account_rk NOT IN (SELECT account_rk FROM md_account_d)
    UNION
    SELECT credit_account_rk, oper_date, steps + 1
    FROM chains JOIN transfers ON debet_account_rk = account_rk AND oper_date > reached
)
SELECT account_rk, min(reached) AS first_reached, min(steps) AS min_steps
FROM chains SEMI JOIN md_account_d USING (account_rk) GROUP BY account_rk
