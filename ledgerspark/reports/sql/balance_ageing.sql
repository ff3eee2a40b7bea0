WITH inflows AS (
    SELECT b.account_rk, balance_out, b.on_date - t.on_date AS age,
           greatest(if(direction = 1, debet_amount, credit_amount), 0) AS inflow
    FROM (FROM $quarter_balances WHERE on_date = DATE '2018-03-31' AND balance_out > 0) b
    LEFT JOIN $turnover t ON t.account_rk = b.account_rk AND t.on_date BETWEEN DATE '2018-01-01' AND b.on_date
), taken AS (
    SELECT *, least(inflow, greatest(balance_out + inflow - sum(inflow) OVER newest_first, 0)) AS amount
    FROM inflows WINDOW newest_first AS (PARTITION BY account_rk ORDER BY age)
)
SELECT account_rk, balance_out,
       sum(if(age <= 7, amount, 0))::DECIMAL(20, 2) AS age_0_7,
       sum(if(age BETWEEN 8 AND 30, amount, 0))::DECIMAL(20, 2) AS age_8_30,
       sum(if(age >= 31, amount, 0))::DECIMAL(20, 2) AS age_31_89,
       (balance_out - sum(amount))::DECIMAL(20, 2) AS age_older
FROM taken GROUP BY account_rk, balance_out
