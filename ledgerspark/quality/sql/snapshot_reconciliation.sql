WITH pairs AS (
    SELECT *, lag(on_date) OVER by_date AS previous_date, lag(balance_out) OVER by_date AS previous_balance
    FROM ft_balance_f WHERE balance_out IS NOT NULL WINDOW by_date AS (PARTITION BY account_rk ORDER BY on_date)
)
SELECT p.account_rk, p.on_date, previous_date, balance_out::DECIMAL(20, 2) AS reported_balance,
       (previous_balance + coalesce(sum(direction * (debet_amount - credit_amount)), 0))::DECIMAL(20, 2)
           AS expected_balance,
       (reported_balance - expected_balance)::DECIMAL(20, 2) AS difference
FROM pairs p JOIN $opened_accounts USING (account_rk)
LEFT JOIN $turnover t ON t.account_rk = p.account_rk AND t.on_date > previous_date AND t.on_date <= p.on_date
GROUP BY p.account_rk, p.on_date, previous_date, balance_out, previous_balance
HAVING difference != 0
