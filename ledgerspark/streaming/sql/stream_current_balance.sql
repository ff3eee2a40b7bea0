WITH moves AS (
    SELECT account_rk, sum(debet_amount - credit_amount) AS net, sum(debet_amount_rub - credit_amount_rub) AS net_rub
    FROM $turnover WHERE on_date >= DATE '2018-01-01' GROUP BY ALL
), uses AS (
    SELECT account_rk, count(*) AS legs, max(oper_date) AS last_oper_date
    FROM (SELECT oper_date, unnest([debet_account_rk, credit_account_rk]) AS account_rk FROM ft_posting_f)
    WHERE oper_date >= DATE '2018-01-01' GROUP BY ALL
)
SELECT account_rk, (opening + direction * coalesce(net, 0))::DECIMAL(20, 2) AS balance_out,
       (opening_rub + direction * coalesce(net_rub, 0))::DECIMAL(32, 10) AS balance_out_rub,
       coalesce(legs, 0) AS legs, last_oper_date
FROM $opened_accounts LEFT JOIN moves USING (account_rk) LEFT JOIN uses USING (account_rk)
