SELECT account_rk, from_date,
       coalesce(balance_in, 0)::DECIMAL(20, 2) AS balance_in,
       coalesce(balance_in_rub, 0)::DECIMAL(32, 10) AS balance_in_rub,
       coalesce(debet_amount, 0)::DECIMAL(20, 2) AS debet_amount,
       coalesce(debet_amount_rub, 0)::DECIMAL(32, 10) AS debet_amount_rub,
       coalesce(credit_amount, 0)::DECIMAL(20, 2) AS credit_amount,
       coalesce(credit_amount_rub, 0)::DECIMAL(32, 10) AS credit_amount_rub,
       balance_out, balance_out_rub, coalesce(active_days, 0)::INT AS active_days
FROM $quarter_sheet WHERE balance_out IS NOT NULL
