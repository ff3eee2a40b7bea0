SELECT line['data_actual_date']::DATE AS data_actual_date, line['data_actual_end_date']::DATE AS data_actual_end_date,
       line['currency_rk']::BIGINT AS currency_rk, line['reduced_cource']::DECIMAL(16, 8) AS reduced_cource,
       line['code_iso_num'] AS code_iso_num
FROM $upserted_rows WHERE target = 'md_exchange_rate_d'
