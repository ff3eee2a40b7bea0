-- Each account's latest-starting version.
SELECT DISTINCT ON (account_rk) *, account_number[1:5] AS ledger_account
FROM md_account_d ORDER BY data_actual_date DESC
