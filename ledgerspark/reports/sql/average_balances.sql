-- Means are rounded in whole numbers of 1e-10, because DuckDB divides decimals as floats.
WITH months AS (
    SELECT account_rk, date_trunc('month', on_date)::DATE AS from_date, count(*) * 100000000 AS divisor,
           replace(sum(balance_out)::DECIMAL(38, 10)::VARCHAR, '.', '')::HUGEINT AS total,
           replace(sum(balance_out_rub)::VARCHAR, '.', '')::HUGEINT AS total_rub,
           min(balance_out) AS min_balance, first(on_date ORDER BY balance_out, on_date) AS min_date,
           max(balance_out) AS max_balance, first(on_date ORDER BY balance_out DESC, on_date) AS max_date
    FROM $quarter_balances GROUP BY ALL
)
SELECT account_rk, from_date,
       ((sign(total) * ((2 * abs(total) + divisor) // (2 * divisor)))::DECIMAL(30, 0) * 0.01)::DECIMAL(20, 2)
           AS average_balance,
       ((sign(total_rub) * ((2 * abs(total_rub) + divisor) // (2 * divisor)))::DECIMAL(30, 0) * 0.01)::DECIMAL(24, 2)
           AS average_balance_rub,
       min_balance, min_date, max_balance, max_date
FROM months
