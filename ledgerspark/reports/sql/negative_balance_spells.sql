SELECT account_rk, min(on_date) AS first_date, max(on_date) AS last_date, count(*)::INT AS day_count,
       min(balance_out) AS lowest_balance, first(on_date ORDER BY balance_out, on_date) AS lowest_date,
       max(on_date) = DATE '2018-03-31' AS still_negative
FROM (
    SELECT *, on_date - (row_number() OVER (PARTITION BY account_rk ORDER BY on_date))::INT AS spell
    FROM $quarter_balances WHERE balance_out < 0
)
GROUP BY account_rk, spell
