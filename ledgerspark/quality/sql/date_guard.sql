SELECT on_date, count(account_rk) AS valid_versions, count(DISTINCT account_rk) AS valid_accounts,
       valid_accounts > 0 AS allowed
FROM (SELECT DATE '2017-06-01' + range::INT AS on_date FROM range(365))
LEFT JOIN md_account_d ON on_date BETWEEN data_actual_date AND data_actual_end_date
GROUP BY on_date
