-- What each account version would add to each month's twelve measures, and whether the report uses it.
SELECT from_date, to_date, account_rk, account_number[1:5] AS ledger_account, char_type AS characteristic,
       is_opened, currency_code IN ('643', '810') AS is_rouble,
       data_actual_date = coalesce(
           max(data_actual_date) FILTER (data_actual_date <= to_date) OVER account_month,
           min(data_actual_date) OVER account_month
       ) AS is_reported,
       if(is_rouble, s.balance_in_rub, 0) AS balance_in_rub, if(is_rouble, 0, balance_in) AS balance_in_val,
       coalesce(s.balance_in_rub, 0) AS balance_in_total,
       coalesce(if(is_rouble, debet_amount_rub, 0), 0) AS turn_deb_rub,
       coalesce(if(is_rouble, 0, debet_amount), 0) AS turn_deb_val, coalesce(debet_amount_rub, 0) AS turn_deb_total,
       coalesce(if(is_rouble, credit_amount_rub, 0), 0) AS turn_cre_rub,
       coalesce(if(is_rouble, 0, credit_amount), 0) AS turn_cre_val, coalesce(credit_amount_rub, 0) AS turn_cre_total,
       if(is_rouble, s.balance_out_rub, 0) AS balance_out_rub, if(is_rouble, 0, balance_out) AS balance_out_val,
       coalesce(s.balance_out_rub, 0) AS balance_out_total
FROM md_account_d JOIN $quarter_sheet s USING (account_rk)
WINDOW account_month AS (PARTITION BY account_rk, from_date)
