SELECT DISTINCT line['oper_date']::DATE AS oper_date,
       line['credit_account_rk']::BIGINT AS credit_account_rk, line['debet_account_rk']::BIGINT AS debet_account_rk,
       line['credit_amount']::DECIMAL(18, 2) AS credit_amount, line['debet_amount']::DECIMAL(18, 2) AS debet_amount
FROM (
    SELECT map(names, contents) AS line FROM $checked_lines
    WHERE extract_name = 'posting_extract' AND reason IS NULL AND NOT is_header
)
