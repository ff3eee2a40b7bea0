WITH on_time AS (FROM ft_posting_f WHERE received_at IS NULL OR received_at < TIMESTAMP '2018-02-01')
SELECT on_date, account_rk, closed.balance_out AS old_balance_out, restated.balance_out AS new_balance_out,
       closed.balance_out_rub AS old_balance_out_rub, restated.balance_out_rub AS new_balance_out_rub
FROM (WITH ft_posting_f AS (FROM on_time) FROM $balance_range) closed
JOIN $balance_range restated USING (on_date, account_rk)
WHERE old_balance_out != new_balance_out OR old_balance_out_rub != new_balance_out_rub
