WITH uses AS (
    SELECT credit_account_rk AS account_rk, oper_date AS seen, 'credit' AS kind FROM ft_posting_f
    UNION ALL SELECT debet_account_rk, oper_date, 'debet' FROM ft_posting_f
    UNION ALL SELECT account_rk, on_date, 'snapshot' FROM ft_balance_f
)
SELECT account_rk, if(account_number IS NULL, 'no_account', 'no_ledger_account') AS reason,
       count(*) FILTER (kind = 'credit') AS credit_legs, count(*) FILTER (kind = 'debet') AS debet_legs,
       count(*) FILTER (kind = 'snapshot') AS snapshots, min(seen) AS first_seen, max(seen) AS last_seen
FROM uses LEFT JOIN $latest_accounts a USING (account_rk)
WHERE NOT EXISTS (FROM md_ledger_account_s WHERE ledger_account::VARCHAR = a.ledger_account)
GROUP BY ALL
