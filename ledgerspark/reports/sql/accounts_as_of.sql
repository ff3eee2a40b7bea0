SELECT DISTINCT ON (account_rk) account_rk, account_number, char_type, a.currency_rk, code_iso_char,
       ledger_account, chapter, ledger_account_name
FROM md_account_d a
LEFT JOIN md_currency_d c
    ON c.currency_rk = a.currency_rk AND DATE '2018-01-31' BETWEEN c.data_actual_date AND c.data_actual_end_date
LEFT JOIN md_ledger_account_s
    ON ledger_account::VARCHAR = account_number[1:5] AND DATE '2018-01-31' BETWEEN start_date AND end_date
WHERE DATE '2018-01-31' BETWEEN a.data_actual_date AND a.data_actual_end_date
ORDER BY a.data_actual_date DESC, c.data_actual_date DESC, start_date DESC
