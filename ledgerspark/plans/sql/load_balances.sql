SELECT line['on_date']::DATE AS on_date, line['account_rk']::BIGINT AS account_rk,
       line['currency_rk']::BIGINT AS currency_rk, line['balance_out']::DECIMAL(18, 2) AS balance_out
FROM $upserted_rows WHERE target = 'ft_balance_f'
