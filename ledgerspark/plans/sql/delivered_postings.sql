-- The postings of accepted files, repeats included.
SELECT line['oper_date']::DATE AS oper_date,
       line['credit_account_rk']::BIGINT AS credit_account_rk, line['debet_account_rk']::BIGINT AS debet_account_rk,
       line['credit_amount']::DECIMAL(18, 2) AS credit_amount, line['debet_amount']::DECIMAL(18, 2) AS debet_amount
FROM $accepted_lines WHERE target = 'ft_posting_f'
