WITH files AS (FROM $extract_file_report), loaded AS (
    SELECT target FROM $upsert_lines WHERE target != 'ft_posting_f'
    UNION ALL SELECT 'ft_posting_f' FROM (SELECT DISTINCT * FROM $delivered_postings)
), stored AS (
    SELECT target FROM $upserted_rows UNION ALL SELECT 'ft_posting_f' FROM $load_postings
)
SELECT t.target AS table_name,
       (SELECT count(*) FROM files WHERE table_name = t.target AND accepted) AS files_accepted,
       (SELECT count(*) FROM files WHERE table_name = t.target AND NOT accepted) AS files_refused,
       (SELECT coalesce(sum(data_lines), 0)::BIGINT FROM files WHERE table_name = t.target AND accepted) AS rows_read,
       (SELECT count(*) FROM loaded WHERE target = t.target) AS rows_loaded,
       (SELECT count(*) FROM stored WHERE target = t.target) AS rows_stored
FROM (SELECT DISTINCT target FROM $extract_columns) t
