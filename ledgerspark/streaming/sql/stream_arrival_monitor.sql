SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS postings,
       count(*) FILTER (received_at::DATE > oper_date) AS late_postings,
       count(*) FILTER (date_diff('month', oper_date, received_at) > 0) AS closed_month_postings,
       max(received_at::DATE - oper_date)::INT AS max_days_late,
       count(*) FILTER (credit_amount IS NULL OR debet_amount IS NULL) AS incomplete_postings
FROM ft_posting_f GROUP BY ALL
