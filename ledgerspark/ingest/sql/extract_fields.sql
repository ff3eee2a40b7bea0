-- One row per well-shaped data line and header field, with the field as text and, if it is one, as a date.
WITH cells AS (
    SELECT extract_name, target, file_name, line_id, field_no, names[field_no] AS column_name,
           CASE WHEN fields[field_no] NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN fields[field_no] END AS content
    FROM (SELECT *, generate_subscripts(names, 1) AS field_no FROM $extract_lines)
    WHERE NOT is_header AND len(fields) <= len(names)
), dated AS (
    SELECT *, CASE
        WHEN extract_name NOT IN ('posting_extract', 'balance_extract')
            THEN if(regexp_full_match(content, '\d{4}-\d\d-\d\d'), string_split(content, '-'), NULL)
        WHEN regexp_full_match(content, '\d\d?(\.\d\d?\.|-\d\d?-|/\d\d?/)\d{4}')
            THEN list_reverse(regexp_split_to_array(content, '\D'))
    END::INT[] AS ymd
    FROM cells
)
SELECT * EXCLUDE (ymd), if(ymd[1] > 0, try(make_date(ymd[1], ymd[2], ymd[3])), NULL) AS as_date FROM dated
