SELECT * EXCLUDE (direction) FROM $quarter_balances WHERE on_date <= DATE '2018-01-31'
