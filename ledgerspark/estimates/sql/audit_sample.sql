WITH laid_out AS (
    SELECT *, date_trunc('month', oper_date)::DATE AS from_date,
           sum(debet_amount_rub) OVER (
               PARTITION BY date_trunc('month', oper_date)
               ORDER BY oper_date, debet_account_rk, credit_account_rk, debet_amount ROWS UNBOUNDED PRECEDING
           ) AS running
    FROM $priced_postings WHERE debet_amount_rub > 0
), draws AS (
    SELECT from_date, max(running) AS total, unnest(range(1, 201))::INT AS draw_no FROM laid_out GROUP BY from_date
)
SELECT draws.from_date, draw_no, oper_date, debet_account_rk, credit_account_rk, debet_amount,
       debet_amount_rub AS debet_rub
FROM draws ASOF JOIN laid_out ON draws.from_date = laid_out.from_date AND (2 * draw_no - 1) * total <= 400 * running
