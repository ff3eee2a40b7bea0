SELECT 'ds' AS schema_name, 'ft_posting_f' AS table_name, 5 AS column_count, count(*) AS row_count FROM ft_posting_f
UNION ALL SELECT 'ds', 'ft_balance_f', 4, count(*) FROM ft_balance_f
UNION ALL SELECT 'ds', 'md_account_d', 7, count(*) FROM md_account_d
UNION ALL SELECT 'ds', 'md_currency_d', 5, count(*) FROM md_currency_d
UNION ALL SELECT 'ds', 'md_exchange_rate_d', 5, count(*) FROM md_exchange_rate_d
UNION ALL SELECT 'ds', 'md_ledger_account_s', 28, count(*) FROM md_ledger_account_s
UNION ALL SELECT 'logs', 'data_load_logs', 5, count(*) FROM data_load_logs
UNION ALL VALUES
    ('dm', 'dm_account_turnover_f', 6, 0), ('dm', 'dm_account_balance_f', 5, 0), ('dm', 'dm_f101_round_f', 29, 0)
