SELECT ledger_account, characteristic, measure, coalesce(closing, 0)::DECIMAL(32, 10) AS reported_out,
       (coalesce(opening, 0) + CASE characteristic WHEN 'А' THEN debet - credit WHEN 'П' THEN credit - debet END)
           ::DECIMAL(32, 10) AS expected_out,
       (reported_out - expected_out)::DECIMAL(32, 10) AS difference, (difference = 0) IS TRUE AS passed
FROM (
    SELECT ledger_account, characteristic, unnest(['rub', 'val', 'total']) AS measure,
           unnest([balance_in_rub, balance_in_val, balance_in_total]) AS opening,
           unnest([turn_deb_rub, turn_deb_val, turn_deb_total]) AS debet,
           unnest([turn_cre_rub, turn_cre_val, turn_cre_total]) AS credit,
           unnest([balance_out_rub, balance_out_val, balance_out_total]) AS closing
    FROM $form101 WHERE characteristic IS NOT NULL
)
