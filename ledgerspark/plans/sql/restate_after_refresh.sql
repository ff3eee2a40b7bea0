WITH refreshed AS MATERIALIZED (FROM $load_postings), was AS (FROM $turnover_range),
     due AS (WITH ft_posting_f AS (FROM refreshed) FROM $turnover_range)
SELECT on_date, count(DISTINCT account_rk) AS accounts,
       sum(weight * debet_amount_rub)::DECIMAL(32, 10) AS debet_delta,
       sum(weight * credit_amount_rub)::DECIMAL(32, 10) AS credit_delta
FROM (SELECT *, 1 AS weight FROM (FROM due EXCEPT FROM was) UNION ALL SELECT *, -1 FROM (FROM was EXCEPT FROM due))
GROUP BY on_date
