WITH header_fields AS (
    SELECT extract_name, file_name, generate_subscripts(names, 1) AS field_no, unnest(names) AS column_name
    FROM $extract_lines WHERE is_header AND extract_name != 'lookup_extract'
)
SELECT extract_name, file_name, field_no::INT AS field_no, column_name,
       count(line_id) - count(content) AS null_count, count(content) AS value_count,
       CASE WHEN column_name = 'currency_code' THEN 'text'
            WHEN count(content) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(content, '-?\d{1,18}')) THEN 'integer'
            WHEN bool_and(regexp_full_match(content, '-?\d{1,18}(\.\d+)?')) THEN 'decimal'
            WHEN count(as_date) = count(content) THEN 'date'
            ELSE 'text' END AS inferred_type
FROM header_fields LEFT JOIN $extract_fields USING (extract_name, file_name, field_no, column_name)
GROUP BY extract_name, file_name, field_no, column_name
