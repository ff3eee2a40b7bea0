WITH stored AS (SELECT * EXCLUDE (received_at) FROM ft_posting_f), loaded AS (FROM $load_postings), tagged AS (
    SELECT oper_date, 'old' AS tag FROM stored
    UNION ALL SELECT oper_date, 'new' FROM loaded
    UNION ALL SELECT oper_date, 'kept' FROM (FROM stored INTERSECT ALL FROM loaded)
)
SELECT oper_date, count(*) FILTER (tag = 'old') AS old_rows, count(*) FILTER (tag = 'new') AS new_rows,
       count(*) FILTER (tag = 'kept') AS kept_rows, new_rows - kept_rows AS added_rows,
       old_rows - kept_rows AS removed_rows, added_rows + removed_rows > 0 AS needs_recompute
FROM tagged GROUP BY oper_date
