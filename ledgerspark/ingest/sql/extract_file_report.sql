SELECT target AS table_name, file_name, count(reason) = 0 AS accepted,
       count(*) - 1 AS data_lines,
       count(*) FILTER (NOT is_header AND reason IS NULL) AS good_lines,
       min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line_id,
       arg_min(reason, line_id) AS first_reason
FROM $checked_lines
GROUP BY target, file_name
