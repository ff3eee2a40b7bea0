SELECT DISTINCT ON (on_date, account_rk) on_date, account_rk, b.currency_rk,
       b.balance_out::DECIMAL(20, 2) AS balance_out,
       (b.balance_out::DECIMAL(20, 2) * coalesce(reduced_cource, 1))::DECIMAL(32, 10) AS balance_out_rub
FROM ft_balance_f b
LEFT JOIN md_exchange_rate_d r
    ON r.currency_rk = b.currency_rk AND on_date BETWEEN data_actual_date AND data_actual_end_date
WHERE r.currency_rk IS NOT NULL OR NOT EXISTS (FROM md_exchange_rate_d WHERE currency_rk = b.currency_rk)
ORDER BY data_actual_date DESC
