-- Every known account's figures for each month of the quarter; null where it has none.
WITH account_months AS (
    SELECT DISTINCT account_rk, unnest([DATE '2018-01-01', DATE '2018-02-01', DATE '2018-03-01']) AS from_date
    FROM md_account_d
), balances AS (
    FROM $quarter_balances UNION ALL BY NAME FROM $seed_balances WHERE on_date = DATE '2017-12-31'
), moves AS (
    SELECT account_rk, date_trunc('month', on_date)::DATE AS from_date, count(*) AS active_days,
           sum(COLUMNS('_amount'))
    FROM $turnover GROUP BY ALL
)
SELECT a.*, moves.* EXCLUDE (account_rk, from_date), opening.account_rk IS NOT NULL AS is_opened,
       opening.balance_out AS balance_in, opening.balance_out_rub AS balance_in_rub,
       closing.balance_out, closing.balance_out_rub
FROM (SELECT *, last_day(from_date) AS to_date FROM account_months) a
LEFT JOIN moves USING (account_rk, from_date)
LEFT JOIN balances opening ON opening.account_rk = a.account_rk AND opening.on_date = a.from_date - 1
LEFT JOIN balances closing ON closing.account_rk = a.account_rk AND closing.on_date = a.to_date
