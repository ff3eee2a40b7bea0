SELECT on_date, account_rk, (direction * (debet_amount - credit_amount))::DECIMAL(20, 2) AS change,
       (direction * (debet_amount_rub - credit_amount_rub))::DECIMAL(32, 10) AS change_rub
FROM $turnover_range JOIN $opened_accounts USING (account_rk)
