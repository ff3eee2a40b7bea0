SELECT line['currency_rk']::BIGINT AS currency_rk, line['data_actual_date']::DATE AS data_actual_date,
       line['data_actual_end_date']::DATE AS data_actual_end_date, line['currency_code'] AS currency_code,
       line['code_iso_char'] AS code_iso_char
FROM $upserted_rows WHERE target = 'md_currency_d'
