-- The first quarter of 2018, carried forward one day at a time.
WITH RECURSIVE moves AS MATERIALIZED (FROM $turnover), carried AS (
    SELECT DATE '2017-12-31' AS on_date, account_rk, currency_rk, direction,
           opening::DECIMAL(20, 2) AS balance_out, opening_rub::DECIMAL(32, 10) AS balance_out_rub
    FROM $opened_accounts
    UNION ALL
    SELECT c.on_date + 1, c.account_rk, currency_rk, direction,
           balance_out + direction * coalesce(debet_amount - credit_amount, 0),
           balance_out_rub + direction * coalesce(debet_amount_rub - credit_amount_rub, 0)
    FROM carried c LEFT JOIN moves m ON m.account_rk = c.account_rk AND m.on_date = c.on_date + 1
    WHERE c.on_date < DATE '2018-03-31'
)
FROM carried WHERE on_date > DATE '2017-12-31'
