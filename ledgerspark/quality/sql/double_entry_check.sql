SELECT oper_date, count(*) AS postings,
       sum(debet)::DECIMAL(32, 10) AS debet_rub, sum(credit)::DECIMAL(32, 10) AS credit_rub,
       sum(debet - credit)::DECIMAL(32, 10) AS difference,
       count(*) FILTER (abs(debet - credit) > 1) AS unbalanced_postings,
       count(*) FILTER (debet_amount IS NULL OR credit_amount IS NULL) AS incomplete_postings
FROM (SELECT *, coalesce(debet_amount_rub, 0) AS debet, coalesce(credit_amount_rub, 0) AS credit FROM $priced_postings)
GROUP BY oper_date
