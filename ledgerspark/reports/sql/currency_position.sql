SELECT on_date, currency_rk,
       (SELECT code_iso_char FROM md_currency_d c
        WHERE c.currency_rk = b.currency_rk AND on_date BETWEEN data_actual_date AND data_actual_end_date
        ORDER BY data_actual_date DESC LIMIT 1) AS code_iso_char,
       count(*) AS accounts,
       sum(if(direction = 1, balance_out, 0))::DECIMAL(20, 2) AS assets,
       sum(if(direction = -1, balance_out, 0))::DECIMAL(20, 2) AS liabilities,
       sum(direction * balance_out)::DECIMAL(20, 2) AS net_position,
       sum(direction * balance_out_rub)::DECIMAL(32, 10) AS net_position_rub
FROM $quarter_balances b WHERE on_date <= DATE '2018-01-31' GROUP BY on_date, currency_rk
