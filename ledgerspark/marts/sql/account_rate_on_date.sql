SELECT *, coalesce(reduced_cource, 1)::DECIMAL(16, 8) AS applied_rate FROM (
    SELECT account_rk, currency_rk,
           (SELECT reduced_cource FROM md_exchange_rate_d r
            WHERE r.currency_rk = a.currency_rk AND DATE '2018-01-15' BETWEEN data_actual_date AND data_actual_end_date
            ORDER BY data_actual_date DESC LIMIT 1) AS reduced_cource
    FROM (SELECT account_rk, arg_max(currency_rk, on_date) AS currency_rk FROM ft_balance_f GROUP BY account_rk) a
)
