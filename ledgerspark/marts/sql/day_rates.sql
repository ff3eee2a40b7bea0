-- For every account and day with a posting, the currency and rate row that price it and the rate applied.
WITH used AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk FROM ft_posting_f
    UNION SELECT oper_date, debet_account_rk FROM ft_posting_f
), currencies AS (
    SELECT DISTINCT ON (account_rk) account_rk, currency_rk FROM ft_balance_f
    WHERE currency_rk IS NOT NULL ORDER BY on_date DESC
), quotes AS (
    SELECT DISTINCT ON (currency_rk, on_date) currency_rk, on_date, data_actual_date, reduced_cource
    FROM md_exchange_rate_d JOIN (SELECT DISTINCT on_date FROM used)
        ON on_date BETWEEN data_actual_date AND data_actual_end_date
    ORDER BY data_actual_date DESC
)
SELECT *, coalesce(reduced_cource, 1)::DECIMAL(16, 8) AS rate
FROM used LEFT JOIN currencies USING (account_rk) LEFT JOIN quotes USING (currency_rk, on_date)
