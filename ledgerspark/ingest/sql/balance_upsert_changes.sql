SELECT on_date, account_rk, if(was.account_rk IS NULL, 'insert', 'update') AS change_type,
       was.currency_rk AS old_currency_rk, changed.currency_rk AS new_currency_rk,
       was.balance_out AS old_balance_out, changed.balance_out AS new_balance_out
FROM (FROM $load_balances EXCEPT FROM ft_balance_f) changed LEFT JOIN ft_balance_f was USING (on_date, account_rk)
