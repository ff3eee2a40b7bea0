SELECT DISTINCT * FROM $delivered_postings
