SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, count(*) AS copies,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       (sum(debet_amount) - min(debet_amount))::DECIMAL(20, 2) AS excess_debet_amount
FROM ft_posting_f GROUP BY ALL HAVING count(*) > 1
