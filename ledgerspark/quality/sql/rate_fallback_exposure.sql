SELECT on_date, account_rk, currency_code, credit_amount, debet_amount,
       CASE WHEN r.currency_rk IS NULL THEN 'no_currency'
            WHEN r.currency_rk NOT IN (SELECT currency_rk FROM md_exchange_rate_d) THEN 'no_rates'
            WHEN r.data_actual_date IS NULL THEN 'gap' ELSE 'null_rate' END AS reason
FROM $turnover_range JOIN $day_rates r USING (on_date, account_rk) JOIN $latest_accounts USING (account_rk)
WHERE currency_code NOT IN ('643', '810') AND reduced_cource IS NULL
