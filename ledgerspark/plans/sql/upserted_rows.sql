-- The rows of all five keyed tables after the load, as maps. Each cell is the last one written.
WITH stored AS (
    SELECT 'ft_balance_f' AS target, t::MAP(VARCHAR, VARCHAR) AS line FROM ft_balance_f t
    UNION ALL SELECT 'md_account_d', t::MAP(VARCHAR, VARCHAR) FROM md_account_d t
    UNION ALL SELECT 'md_currency_d', t::MAP(VARCHAR, VARCHAR) FROM md_currency_d t
    UNION ALL SELECT 'md_exchange_rate_d', t::MAP(VARCHAR, VARCHAR) FROM md_exchange_rate_d t
    UNION ALL SELECT 'md_ledger_account_s', t::MAP(VARCHAR, VARCHAR) FROM md_ledger_account_s t
), cells AS (
    SELECT target, turn, unnest(map_keys(line)) AS column_name, unnest(map_values(line)) AS content,
           coalesce(line['on_date'], line['data_actual_date'], line['start_date']) AS key_date,
           coalesce(line['account_rk'], line['ledger_account'], line['currency_rk']) AS key_number
    FROM (SELECT *, 0 AS turn FROM stored UNION ALL FROM $upsert_lines WHERE target != 'ft_posting_f')
)
SELECT target, map(list(column_name), list(content)) AS line
FROM (FROM cells QUALIFY turn = max(turn) OVER (PARTITION BY target, key_date, key_number, column_name))
GROUP BY target, key_date, key_number
