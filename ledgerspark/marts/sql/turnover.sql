-- The turnover of all days, converted leg by leg.
WITH postings AS (FROM $priced_postings), legs AS (
    SELECT oper_date, credit_account_rk AS account_rk, credit_amount, credit_amount_rub FROM postings
    UNION ALL BY NAME
    SELECT oper_date, debet_account_rk AS account_rk, debet_amount, debet_amount_rub FROM postings
)
SELECT oper_date AS on_date, account_rk,
       coalesce(sum(credit_amount), 0)::DECIMAL(20, 2) AS credit_amount,
       coalesce(sum(credit_amount_rub), 0)::DECIMAL(32, 10) AS credit_amount_rub,
       coalesce(sum(debet_amount), 0)::DECIMAL(20, 2) AS debet_amount,
       coalesce(sum(debet_amount_rub), 0)::DECIMAL(32, 10) AS debet_amount_rub
FROM legs GROUP BY ALL
