WITH RECURSIVE marked AS (
    SELECT *, row_number() OVER by_start AS version_no, (
        data_actual_date = lag(data_actual_end_date) OVER by_start + 1
        AND data_actual_date <= data_actual_end_date
        AND lag(data_actual_date <= data_actual_end_date) OVER by_start
        AND (account_number, char_type, currency_rk, currency_code)
            = lag((account_number, char_type, currency_rk, currency_code)) OVER by_start
    ) IS TRUE AS continues
    FROM md_account_d WINDOW by_start AS (PARTITION BY account_rk ORDER BY data_actual_date)
), runs AS (
    SELECT account_rk, version_no, version_no AS run FROM marked WHERE NOT continues
    UNION ALL
    SELECT m.account_rk, m.version_no, run
    FROM runs JOIN marked m ON m.account_rk = runs.account_rk AND m.version_no = runs.version_no + 1 AND continues
)
SELECT min(data_actual_date) AS data_actual_date, arg_max(data_actual_end_date, version_no) AS data_actual_end_date,
       account_rk, account_number, char_type, currency_rk, currency_code, count(*) AS versions_merged
FROM marked JOIN runs USING (account_rk, version_no)
GROUP BY account_rk, run, account_number, char_type, currency_rk, currency_code
