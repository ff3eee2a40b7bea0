-- Every header and non-empty data line, decoded and split. Fields are null on a malformed line.
WITH decoded AS (
    SELECT 'posting_extract' AS extract_name, 'ft_posting_f' AS target, file_name, line_id, line_text
    FROM posting_extract
    UNION ALL SELECT 'balance_extract', 'ft_balance_f', file_name, line_id, line_text FROM balance_extract
    UNION ALL SELECT 'account_extract', 'md_account_d', file_name, line_id, line_text FROM account_extract
    UNION ALL
    SELECT 'lookup_extract', table_name, file_name, line_id, try(decode(line_bytes))
    FROM lookup_extract WHERE table_name != 'md_currency_d'
    UNION ALL
    -- Windows-1252 differs from Latin-1 in bytes 128 to 159, five of which it lacks.
    SELECT 'lookup_extract', table_name, file_name, line_id,
           CASE WHEN NOT list_has_any(bytes, [129, 141, 143, 144, 157]) THEN array_to_string(
               [if(b BETWEEN 128 AND 159, '€?‚ƒ„…†‡ˆ‰Š‹Œ?Ž??‘’“”•–—˜™š›œ?žŸ'[b - 127], chr(b)) FOR b IN bytes], ''
           ) END
    FROM (
        SELECT *, [('0x' || pair)::INT FOR pair IN regexp_extract_all(hex(line_bytes), '..')] AS bytes
        FROM lookup_extract WHERE table_name = 'md_currency_d'
    )
), trimmed AS (
    SELECT extract_name, target, file_name, line_id,
           regexp_replace(line_text, '\r\z', '') AS line,
           if(extract_name = 'balance_extract', ',', ';') AS sep,
           '("(?:[^"]|"")*"|[^"' || sep || ']*)' || sep AS field_pattern,
           line_id = min(line_id) OVER (PARTITION BY extract_name, target, file_name) AS is_header
    FROM decoded
), split AS (
    SELECT extract_name, target, file_name, line_id, is_header,
           CASE WHEN regexp_full_match(line || sep, '(?:' || field_pattern || ')+')
                 AND NOT regexp_matches(line, '[\r\n]')
           THEN [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
                 FOR f IN regexp_extract_all(line || sep, field_pattern, 1)]
           END AS fields
    FROM trimmed WHERE is_header OR line IS DISTINCT FROM ''
)
SELECT line.*,
       [translate(f, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR f IN header.fields] AS names
FROM split line JOIN split header USING (extract_name, target, file_name)
WHERE header.is_header
