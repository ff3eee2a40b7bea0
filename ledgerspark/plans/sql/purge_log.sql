SELECT * FROM data_load_logs
WHERE NOT regexp_matches(coalesce(message, ''), 'экспортир|18 строк|\AЗагрузка данных|\AРасчет')
