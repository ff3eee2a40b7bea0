FROM $form101_quarter WHERE from_date = DATE '2018-01-01'
