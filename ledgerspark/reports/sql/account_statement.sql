WITH entries AS (
    SELECT oper_date, received_at, unnest(['credit', 'debet']) AS leg,
           unnest([credit_account_rk, debet_account_rk]) AS account_rk,
           unnest([debet_account_rk, credit_account_rk]) AS other_account_rk,
           unnest([coalesce(credit_amount, 0), coalesce(debet_amount, 0)]) AS amount
    FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
)
SELECT account_rk, count(*) OVER so_far AS entry_no, oper_date, leg, other_account_rk, amount,
       (opening + sum(if((leg = 'debet') = (direction = 1), amount, -amount)) OVER so_far)::DECIMAL(20, 2)
           AS running_balance
FROM entries JOIN $opened_accounts USING (account_rk)
WINDOW so_far AS (
    PARTITION BY account_rk ORDER BY oper_date, received_at NULLS FIRST, leg, other_account_rk, amount
    ROWS UNBOUNDED PRECEDING
)
