SELECT row_number() OVER (ORDER BY account_rk, on_date) AS row_no, account_rk, on_date, debet_amount,
       credit_amount, balance_out, balance_out_rub
FROM $balance_range LEFT JOIN $turnover USING (account_rk, on_date) ORDER BY row_no
