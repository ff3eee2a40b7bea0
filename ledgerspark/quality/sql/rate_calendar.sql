WITH calendar AS (
    SELECT currency_rk, DATE '2017-12-01' + unnest(range(121))::INT AS on_date
    FROM (SELECT currency_rk FROM md_exchange_rate_d UNION SELECT currency_rk FROM md_currency_d)
), seen AS (
    SELECT currency_rk, on_date, count(data_actual_date) AS all_rows,
           count(*) FILTER (on_date BETWEEN data_actual_date AND data_actual_end_date) AS enclosing_rows,
           last(reduced_cource ORDER BY data_actual_date)
               FILTER (on_date BETWEEN data_actual_date AND data_actual_end_date) AS rate,
           arg_max(reduced_cource, data_actual_date) FILTER (data_actual_date <= on_date) AS last_known_rate
    FROM calendar LEFT JOIN md_exchange_rate_d USING (currency_rk) GROUP BY ALL
)
SELECT currency_rk, on_date, enclosing_rows, coalesce(rate, 1)::DECIMAL(16, 8) AS applied_rate, last_known_rate,
       CASE WHEN all_rows = 0 THEN 'no_rates' WHEN enclosing_rows = 0 THEN 'gap'
            WHEN enclosing_rows > 1 THEN 'overlap' WHEN rate IS NULL THEN 'null_rate' ELSE 'ok' END AS status
FROM seen
