-- The accounts that have balances, with their side and their balance at the end of 2017.
SELECT account_rk, side.currency_rk, if(char_type = 'А', 1, -1)::TINYINT AS direction,
       coalesce(balance_out, 0) AS opening, coalesce(balance_out_rub, 0) AS opening_rub
FROM (
    SELECT DISTINCT ON (account_rk) * FROM md_account_d WHERE char_type IN ('А', 'П') ORDER BY data_actual_date DESC
) side
LEFT JOIN (FROM $seed_balances WHERE on_date = DATE '2017-12-31') USING (account_rk)
