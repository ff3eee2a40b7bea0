SELECT depth, characteristic, if(depth >= 1, chapter, NULL) AS chapter,
       if(depth >= 2, section_number, NULL) AS section_number, if(depth = 3, ledger1_account, NULL) AS ledger1_account,
       count(*) AS ledger_accounts, sum(COLUMNS('_total'))::DECIMAL(32, 10)
FROM (
    SELECT report.*, section_number, ledger1_account, unnest([0, 1, 2, 3]) AS depth
    FROM $form101 report JOIN $reported_chart USING (from_date, ledger_account) WHERE characteristic IS NOT NULL
)
GROUP BY 1, 2, 3, 4, 5
