SELECT from_date, to_date,
       if(chapter NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL'), chapter, '0') AS chapter, ledger_account,
       if(characteristic NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL'), characteristic, '0') AS characteristic,
       coalesce(balance_in_rub, 0) AS balance_in_rub, 0::DECIMAL(32, 10) AS r_balance_in_rub,
       coalesce(balance_in_val, 0) AS balance_in_val, 0::DECIMAL(20, 2) AS r_balance_in_val,
       coalesce(balance_in_total, 0) AS balance_in_total, 0::DECIMAL(32, 10) AS r_balance_in_total,
       coalesce(turn_deb_rub, 0) AS turn_deb_rub, 0::DECIMAL(32, 10) AS r_turn_deb_rub,
       coalesce(turn_deb_val, 0) AS turn_deb_val, 0::DECIMAL(20, 2) AS r_turn_deb_val,
       coalesce(turn_deb_total, 0) AS turn_deb_total, 0::DECIMAL(32, 10) AS r_turn_deb_total,
       coalesce(turn_cre_rub, 0) AS turn_cre_rub, 0::DECIMAL(32, 10) AS r_turn_cre_rub,
       coalesce(turn_cre_val, 0) AS turn_cre_val, 0::DECIMAL(20, 2) AS r_turn_cre_val,
       coalesce(turn_cre_total, 0) AS turn_cre_total, 0::DECIMAL(32, 10) AS r_turn_cre_total,
       coalesce(balance_out_rub, 0) AS balance_out_rub, 0::DECIMAL(32, 10) AS r_balance_out_rub,
       coalesce(balance_out_val, 0) AS balance_out_val, 0::DECIMAL(20, 2) AS r_balance_out_val,
       coalesce(balance_out_total, 0) AS balance_out_total, 0::DECIMAL(32, 10) AS r_balance_out_total
FROM $form101
