WITH open_accounts AS (
    SELECT DISTINCT ON (account_rk) account_rk, account_number FROM md_account_d
    WHERE DATE '2018-03-31' BETWEEN data_actual_date AND data_actual_end_date ORDER BY data_actual_date DESC
), uses AS (
    SELECT unnest([credit_account_rk, debet_account_rk]) AS account_rk, oper_date
    FROM ft_posting_f WHERE oper_date <= DATE '2018-03-31'
)
SELECT account_rk, account_number, max(oper_date) AS last_oper_date,
       (DATE '2018-03-31' - max(oper_date))::INT AS idle_days
FROM open_accounts LEFT JOIN uses USING (account_rk)
GROUP BY ALL HAVING count(*) FILTER (oper_date >= DATE '2018-01-31') = 0
