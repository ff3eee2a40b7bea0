SELECT on_date, account_rk, currency_rk, balance_out, balance_out_rub, reduced_cource AS closing_rate,
       (balance_out * reduced_cource)::DECIMAL(32, 10) AS revalued_rub,
       (revalued_rub - balance_out_rub)::DECIMAL(32, 10) AS revaluation
FROM (
    SELECT DISTINCT ON (on_date, account_rk) * FROM $quarter_balances JOIN md_exchange_rate_d USING (currency_rk)
    WHERE on_date = last_day(on_date) AND on_date BETWEEN data_actual_date AND data_actual_end_date
    ORDER BY data_actual_date DESC
)
WHERE reduced_cource IS NOT NULL
