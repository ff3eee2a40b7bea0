WITH corrected AS MATERIALIZED (FROM $load_exchange_rates)
SELECT account_rk,
       (repriced.balance_in_rub - priced.balance_in_rub)::DECIMAL(32, 10) AS opening_delta,
       (repriced.debet_amount_rub - priced.debet_amount_rub)::DECIMAL(32, 10) AS debet_delta,
       (repriced.credit_amount_rub - priced.credit_amount_rub)::DECIMAL(32, 10) AS credit_delta,
       (repriced.balance_out_rub - priced.balance_out_rub)::DECIMAL(32, 10) AS closing_delta
FROM (WITH md_exchange_rate_d AS (FROM corrected) FROM $account_turnover_sheet) repriced
JOIN $account_turnover_sheet priced USING (account_rk, from_date)
WHERE from_date = DATE '2018-01-01'
  AND (opening_delta != 0 OR debet_delta != 0 OR credit_delta != 0 OR closing_delta != 0)
