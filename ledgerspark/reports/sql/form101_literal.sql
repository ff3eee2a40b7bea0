WITH cells AS (
    SELECT chapter, chart.ledger_account::VARCHAR AS ledger_account, v.characteristic, is_opened,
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
    FROM md_ledger_account_s chart
    LEFT JOIN $version_measures v ON v.ledger_account = chart.ledger_account::VARCHAR AND from_date = DATE '2018-01-01'
    GROUP BY 1, 2, 3, 4
), merged AS (
    SELECT ledger_account, sum(COLUMNS('_(rub|total)'))::DECIMAL(32, 10), sum(COLUMNS('_val'))::DECIMAL(20, 2)
    FROM cells GROUP BY chapter, ledger_account, characteristic
)
SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date, chapter, ledger_account, characteristic,
       cells.balance_in_rub, cells.balance_in_val, cells.balance_in_total,
       moves.turn_deb_rub, moves.turn_deb_val, moves.turn_deb_total,
       moves.turn_cre_rub, moves.turn_cre_val, moves.turn_cre_total,
       closing.balance_out_rub, closing.balance_out_val, closing.balance_out_total
FROM cells JOIN merged moves USING (ledger_account) JOIN merged closing USING (ledger_account)
