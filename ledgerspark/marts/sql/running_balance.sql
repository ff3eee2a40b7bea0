SELECT account_rk, min(on_date) AS first_day, max(on_date) AS last_day, balance_out, balance_out_rub
FROM (SELECT *, count(debet_amount) OVER (PARTITION BY account_rk ORDER BY on_date) AS moves FROM $account_history)
GROUP BY account_rk, moves, balance_out, balance_out_rub
