WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY debet_account_rk, credit_account_rk, debet_amount, credit_amount ORDER BY oper_date
    ) AS pair_no
    FROM ft_posting_f WHERE debet_amount > 0 AND credit_amount > 0
)
SELECT p.debet_account_rk AS low_account_rk, p.credit_account_rk AS high_account_rk,
       p.debet_amount AS low_amount, p.credit_amount AS high_amount, p.pair_no,
       p.oper_date AS low_debited_on, mirror.oper_date AS low_credited_on,
       abs(p.oper_date - mirror.oper_date)::INT AS days_apart
FROM numbered p JOIN numbered mirror
    ON mirror.debet_account_rk = p.credit_account_rk AND mirror.credit_account_rk = p.debet_account_rk
   AND mirror.debet_amount = p.credit_amount AND mirror.credit_amount = p.debet_amount AND mirror.pair_no = p.pair_no
WHERE p.debet_account_rk < p.credit_account_rk
