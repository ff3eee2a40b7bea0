-- The columns that each extract may deliver. The size is a text's length or a decimal's scale.
SELECT extract_name, target, unnest(string_split(names, ' ')) AS column_name, kind, size, required
FROM (VALUES
    ('posting_extract', 'ft_posting_f', 'oper_date', 'date', NULL, true),
    ('posting_extract', 'ft_posting_f', 'credit_account_rk debet_account_rk', 'bigint', NULL, true),
    ('posting_extract', 'ft_posting_f', 'credit_amount debet_amount', 'amount', 2, false),
    ('balance_extract', 'ft_balance_f', 'on_date', 'date', NULL, true),
    ('balance_extract', 'ft_balance_f', 'account_rk', 'bigint', NULL, true),
    ('balance_extract', 'ft_balance_f', 'currency_rk', 'bigint', NULL, false),
    ('balance_extract', 'ft_balance_f', 'balance_out', 'amount', 2, false),
    ('account_extract', 'md_account_d', 'data_actual_date data_actual_end_date', 'date', NULL, true),
    ('account_extract', 'md_account_d', 'account_rk currency_rk', 'bigint', NULL, true),
    ('account_extract', 'md_account_d', 'account_number', 'text', 20, true),
    ('account_extract', 'md_account_d', 'char_type', 'text', 1, true),
    ('account_extract', 'md_account_d', 'currency_code', 'text', 3, true),
    ('lookup_extract', 'md_currency_d', 'currency_rk', 'bigint', NULL, true),
    ('lookup_extract', 'md_currency_d', 'data_actual_date', 'date', NULL, true),
    ('lookup_extract', 'md_currency_d', 'data_actual_end_date', 'date', NULL, false),
    ('lookup_extract', 'md_currency_d', 'currency_code code_iso_char', 'text', 3, false),
    ('lookup_extract', 'md_exchange_rate_d', 'data_actual_date', 'date', NULL, true),
    ('lookup_extract', 'md_exchange_rate_d', 'data_actual_end_date', 'date', NULL, false),
    ('lookup_extract', 'md_exchange_rate_d', 'currency_rk', 'bigint', NULL, true),
    ('lookup_extract', 'md_exchange_rate_d', 'reduced_cource', 'rate', 8, false),
    ('lookup_extract', 'md_exchange_rate_d', 'code_iso_num', 'text', 3, false),
    ('lookup_extract', 'md_ledger_account_s', 'ledger_account', 'bigint', NULL, true),
    ('lookup_extract', 'md_ledger_account_s', 'start_date', 'date', NULL, true),
    ('lookup_extract', 'md_ledger_account_s', 'end_date', 'date', NULL, false),
    ('lookup_extract', 'md_ledger_account_s', 'chapter_name', 'text', 16, false),
    ('lookup_extract', 'md_ledger_account_s', 'section_name', 'text', 22, false),
    ('lookup_extract', 'md_ledger_account_s', 'subsection_name', 'text', 21, false),
    ('lookup_extract', 'md_ledger_account_s', 'ledger1_account_name', 'text', 47, false),
    ('lookup_extract', 'md_ledger_account_s', 'ledger_account_name', 'text', 153, false),
    ('lookup_extract', 'md_ledger_account_s', 'pair_account', 'text', 5, false),
    ('lookup_extract', 'md_ledger_account_s', 'section_number ledger1_account is_resident is_reserve is_reserved '
        || 'is_loan is_reserved_assets is_overdue is_interests is_rub_only', 'int', NULL, false),
    ('lookup_extract', 'md_ledger_account_s', 'chapter characteristic min_term min_term_measure max_term '
        || 'max_term_measure ledger_acc_full_name_translit is_revaluation is_correct', 'text', 1, false)
) AS declared (extract_name, target, names, kind, size, required)
