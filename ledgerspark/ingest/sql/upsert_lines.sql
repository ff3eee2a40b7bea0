-- Accepted lines without the repeats within their file, numbered in the order in which they apply.
SELECT target, line, row_number() OVER (ORDER BY file_name, line_id) AS turn
FROM (FROM $accepted_lines QUALIFY line_id = min(line_id) OVER (PARTITION BY target, file_name, contents))
