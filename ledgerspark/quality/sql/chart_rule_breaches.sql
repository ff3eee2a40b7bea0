SELECT * FROM (
    SELECT account_rk, unnest([
        if(NOT regexp_full_match(account_number, '\d{20}'), 'bad_number', NULL),
        if(entry.ledger_account IS NULL, 'not_in_chart', NULL),
        if(char_type NOT IN ('А', 'П'), 'unknown_side', NULL),
        if([char_type, characteristic] IN (['А', 'П'], ['П', 'А']), 'wrong_side', NULL),
        if(is_rub_only = 1 AND currency_code NOT IN ('643', '810'), 'foreign_in_rub_only', NULL)
    ]) AS breach, account_number
    FROM $latest_accounts a
    LEFT JOIN (SELECT DISTINCT ON (ledger_account) * FROM md_ledger_account_s ORDER BY start_date DESC) entry
        ON entry.ledger_account::VARCHAR = a.ledger_account
) WHERE breach IS NOT NULL
