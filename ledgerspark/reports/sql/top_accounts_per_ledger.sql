SELECT ledger_account, characteristic,
       (row_number() OVER (line ORDER BY abs(balance_out_rub) DESC, account_rk))::INT AS place,
       account_rk, balance_out_rub, abs(balance_out_rub)::DOUBLE / sum(abs(balance_out_rub)) OVER line AS share
FROM $balance_range JOIN $ledger_prefix_join USING (account_rk)
WHERE on_date = DATE '2018-01-31' AND balance_out_rub != 0
WINDOW line AS (PARTITION BY ledger_account, characteristic)
QUALIFY place <= 10
