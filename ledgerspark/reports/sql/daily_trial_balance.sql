WITH balances AS (FROM $balance_range UNION ALL FROM $seed_balances WHERE on_date = DATE '2017-12-31')
SELECT a.on_date, ledger_account, characteristic,
       coalesce(sum(eve.balance_out_rub), 0)::DECIMAL(32, 10) AS balance_in_total,
       coalesce(sum(debet_amount_rub), 0)::DECIMAL(32, 10) AS turn_deb_total,
       coalesce(sum(credit_amount_rub), 0)::DECIMAL(32, 10) AS turn_cre_total,
       coalesce(sum(closing.balance_out_rub), 0)::DECIMAL(32, 10) AS balance_out_total
FROM (SELECT *, DATE '2018-01-01' + unnest(range(31))::INT AS on_date FROM $ledger_prefix_join) a
LEFT JOIN $turnover USING (account_rk, on_date)
LEFT JOIN balances closing USING (account_rk, on_date)
LEFT JOIN balances eve ON eve.account_rk = a.account_rk AND eve.on_date = a.on_date - 1
GROUP BY ALL
