-- The chart version that each month's report uses.
SELECT DISTINCT ON (from_date, ledger_account) from_date, last_day(from_date) AS to_date,
       ledger_account::VARCHAR AS ledger_account, chapter, section_number, ledger1_account
FROM (SELECT *, unnest([DATE '2018-01-01', DATE '2018-02-01', DATE '2018-03-01']) AS from_date FROM md_ledger_account_s)
ORDER BY if(start_date <= last_day(from_date), start_date, NULL) DESC NULLS LAST, start_date
