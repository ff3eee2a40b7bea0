WITH runs AS (
    SELECT DISTINCT *, start_time::DATE AS run_date, regexp_extract(message, '(\d+) строк', 1) AS digits
    FROM data_load_logs
), calendar AS (
    SELECT table_name, DATE '2017-12-01' + unnest(range(121))::INT AS run_date
    FROM (SELECT DISTINCT table_name FROM data_load_logs)
)
SELECT table_name, run_date, count(start_time) AS runs, coalesce(sum(duration), 0)::DECIMAL(28, 6) AS total_seconds,
       max(duration) AS max_seconds,
       coalesce(sum(try_cast(digits AS BIGINT)) FILTER (length(digits) <= 12), 0)::BIGINT AS rows_reported
FROM calendar LEFT JOIN runs USING (table_name, run_date) GROUP BY ALL
