-- Every line with its first fault, and its values by column name in one spelling per value.
WITH lines AS (FROM $extract_lines), declared AS (FROM $extract_columns), targets AS (
    SELECT extract_name, target, list(column_name) AS allowed, list(column_name) FILTER (required) AS needed
    FROM declared GROUP BY ALL
), typed AS (
    SELECT *, CASE
        WHEN kind = 'text' THEN content
        WHEN kind = 'date' THEN as_date::VARCHAR
        WHEN NOT regexp_full_match(content, '-?\d+' || coalesce('(\.\d{1,' || size || '})?', '')) THEN NULL
        WHEN kind = 'int' THEN try_cast(content AS INT)::VARCHAR
        WHEN kind = 'bigint' THEN try_cast(content AS BIGINT)::VARCHAR
        WHEN kind = 'amount' THEN try_cast(content AS DECIMAL(18, 2))::VARCHAR
        WHEN kind = 'rate' THEN try_cast(content AS DECIMAL(16, 8))::VARCHAR
    END AS parsed
    FROM $extract_fields JOIN declared USING (extract_name, target, column_name)
), judged AS (
    SELECT extract_name, line_id, list(parsed ORDER BY field_no) AS contents, CASE
        WHEN bool_or(required AND content IS NULL) THEN 'required'
        WHEN bool_or(content IS NOT NULL AND parsed IS NULL) THEN 'type'
        WHEN bool_or(kind = 'text' AND length(content) > size) THEN 'length'
    END AS fault
    FROM typed GROUP BY extract_name, line_id
)
SELECT extract_name, target, file_name, line_id, is_header, names, contents, CASE
    WHEN (list_has_all(allowed, names) AND list_has_all(names, needed) AND list_unique(names) = len(names))
        IS NOT TRUE THEN 'header'
    WHEN fields IS NULL OR len(fields) > len(names) THEN 'shape'
    ELSE fault
END AS reason
FROM lines LEFT JOIN targets USING (extract_name, target) LEFT JOIN judged USING (extract_name, line_id)
