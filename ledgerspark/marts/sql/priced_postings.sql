-- Every posting with both legs in roubles.
WITH rates AS (FROM $day_rates)
SELECT p.*, (credit_amount::DECIMAL(20, 2) * c.rate)::DECIMAL(32, 10) AS credit_amount_rub,
       (debet_amount::DECIMAL(20, 2) * d.rate)::DECIMAL(32, 10) AS debet_amount_rub
FROM ft_posting_f p
JOIN rates c ON c.on_date = oper_date AND c.account_rk = credit_account_rk
JOIN rates d ON d.on_date = oper_date AND d.account_rk = debet_account_rk
