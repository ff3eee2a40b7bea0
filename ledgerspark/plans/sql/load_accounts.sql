SELECT line['data_actual_date']::DATE AS data_actual_date, line['data_actual_end_date']::DATE AS data_actual_end_date,
       line['account_rk']::BIGINT AS account_rk, line['account_number'] AS account_number,
       line['char_type'] AS char_type, line['currency_rk']::BIGINT AS currency_rk,
       line['currency_code'] AS currency_code
FROM $upserted_rows WHERE target = 'md_account_d'
