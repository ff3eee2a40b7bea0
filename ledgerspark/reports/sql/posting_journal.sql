SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
       (SELECT arg_max(account_number, data_actual_date) FROM md_account_d
        WHERE account_rk = credit_account_rk AND oper_date BETWEEN data_actual_date AND data_actual_end_date)
           AS credit_account_number,
       (SELECT arg_max(account_number, data_actual_date) FROM md_account_d
        WHERE account_rk = debet_account_rk AND oper_date BETWEEN data_actual_date AND data_actual_end_date)
           AS debet_account_number,
       credit_amount_rub, debet_amount_rub
FROM $priced_postings
