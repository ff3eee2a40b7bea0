-- Every account keeps taking its neighbours' smallest label until none changes.
WITH RECURSIVE links AS (
    SELECT debet_account_rk AS a, credit_account_rk AS b FROM ft_posting_f
    INTERSECT SELECT credit_account_rk, debet_account_rk FROM ft_posting_f
), labelled (account_rk, group_rk) USING KEY (account_rk) AS (
    SELECT DISTINCT account_rk, account_rk
    FROM (SELECT unnest([debet_account_rk, credit_account_rk]) AS account_rk FROM ft_posting_f)
    UNION ALL
    SELECT b, min(changed.group_rk)
    FROM labelled changed JOIN links ON a = changed.account_rk JOIN recurring.labelled known ON known.account_rk = b
    WHERE changed.group_rk < known.group_rk GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY group_rk) AS group_size FROM labelled
