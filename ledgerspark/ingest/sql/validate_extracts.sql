SELECT extract_name, line_id, file_name, reason FROM $checked_lines
WHERE reason != 'header' OR reason = 'header' AND is_header
