-- The data lines of files without a bad line, each as a map from column name to value.
SELECT target, file_name, line_id, contents, map(names, contents) AS line
FROM (FROM $checked_lines QUALIFY count(reason) OVER (PARTITION BY extract_name, target, file_name) = 0)
WHERE NOT is_header
