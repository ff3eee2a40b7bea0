SELECT from_date, to_date, chapter, ledger_account, characteristic,
       sum(if(account_rk IS NULL, 0, balance_in_rub))::DECIMAL(32, 10) AS balance_in_rub,
       sum(if(account_rk IS NULL, 0, balance_in_val))::DECIMAL(20, 2) AS balance_in_val,
       sum(if(account_rk IS NULL, 0, balance_in_total))::DECIMAL(32, 10) AS balance_in_total,
       sum(if(account_rk IS NULL, 0, turn_deb_rub))::DECIMAL(32, 10) AS turn_deb_rub,
       sum(if(account_rk IS NULL, 0, turn_deb_val))::DECIMAL(20, 2) AS turn_deb_val,
       sum(if(account_rk IS NULL, 0, turn_deb_total))::DECIMAL(32, 10) AS turn_deb_total,
       sum(if(account_rk IS NULL, 0, turn_cre_rub))::DECIMAL(32, 10) AS turn_cre_rub,
       sum(if(account_rk IS NULL, 0, turn_cre_val))::DECIMAL(20, 2) AS turn_cre_val,
       sum(if(account_rk IS NULL, 0, turn_cre_total))::DECIMAL(32, 10) AS turn_cre_total,
       sum(if(account_rk IS NULL, 0, balance_out_rub))::DECIMAL(32, 10) AS balance_out_rub,
       sum(if(account_rk IS NULL, 0, balance_out_val))::DECIMAL(20, 2) AS balance_out_val,
       sum(if(account_rk IS NULL, 0, balance_out_total))::DECIMAL(32, 10) AS balance_out_total
FROM $reported_chart LEFT JOIN (FROM $version_measures WHERE is_reported) USING (from_date, to_date, ledger_account)
GROUP BY ALL
