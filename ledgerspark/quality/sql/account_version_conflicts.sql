WITH compared AS (
    SELECT v.*, max(e.data_actual_date) AS previous_start, max(e.data_actual_end_date) AS latest_end
    FROM md_account_d v LEFT JOIN md_account_d e
        ON e.account_rk = v.account_rk AND e.data_actual_date < v.data_actual_date
    GROUP BY ALL
)
SELECT * FROM (
    SELECT v.account_rk, v.data_actual_date, unnest([
        if(v.data_actual_end_date < v.data_actual_date, 'backwards', NULL),
        if(v.data_actual_date <= latest_end, 'overlap', NULL),
        if(v.data_actual_date - latest_end > 1, 'gap', NULL),
        if(v.char_type != p.char_type, 'side', NULL),
        if(v.currency_rk != p.currency_rk, 'currency', NULL),
        if(v.account_number[1:5] != p.account_number[1:5], 'ledger_account', NULL)
    ]) AS issue, previous_start
    FROM compared v LEFT JOIN md_account_d p ON p.account_rk = v.account_rk AND p.data_actual_date = previous_start
) WHERE issue IS NOT NULL
