WITH on_time AS (FROM ft_posting_f WHERE received_at IS NULL OR received_at < TIMESTAMP '2018-02-01')
SELECT ledger_account, characteristic, measure, filed.amount AS filed_value, amended.amount AS amended_value,
       (coalesce(amended_value, 0) - coalesce(filed_value, 0))::DECIMAL(32, 10) AS difference
FROM (WITH ft_posting_f AS (FROM on_time) FROM $form101_cells) filed
JOIN $form101_cells amended USING (ledger_account, characteristic, measure)
WHERE filed_value IS DISTINCT FROM amended_value
