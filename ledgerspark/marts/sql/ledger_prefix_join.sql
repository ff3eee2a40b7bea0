SELECT account_rk, chapter, ledger_account, characteristic, is_rouble
FROM $version_measures JOIN $reported_chart USING (from_date, ledger_account)
WHERE is_reported AND from_date = DATE '2018-01-01'
