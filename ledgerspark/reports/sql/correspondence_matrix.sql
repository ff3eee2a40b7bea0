SELECT date_trunc('month', oper_date)::DATE AS from_date,
       coalesce(d.ledger_account, 'unknown') AS debet_ledger_account,
       coalesce(c.ledger_account, 'unknown') AS credit_ledger_account, count(*) AS postings,
       sum(coalesce(debet_amount_rub, 0))::DECIMAL(32, 10) AS debet_rub,
       sum(coalesce(credit_amount_rub, 0))::DECIMAL(32, 10) AS credit_rub
FROM $priced_postings
LEFT JOIN $latest_accounts d ON d.account_rk = debet_account_rk
LEFT JOIN $latest_accounts c ON c.account_rk = credit_account_rk
GROUP BY ALL
