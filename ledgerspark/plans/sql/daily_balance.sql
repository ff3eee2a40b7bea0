FROM $balance_range WHERE on_date = DATE '2018-01-01'
