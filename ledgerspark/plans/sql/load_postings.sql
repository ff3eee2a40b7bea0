SELECT DISTINCT * FROM $delivered_postings
UNION ALL
SELECT * EXCLUDE (received_at) FROM ft_posting_f
WHERE NOT EXISTS (FROM $extract_file_report WHERE table_name = 'ft_posting_f' AND accepted)
