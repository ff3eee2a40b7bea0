SELECT line['chapter'] AS chapter,
       line['chapter_name'] AS chapter_name,
       line['section_number']::INT AS section_number,
       line['section_name'] AS section_name,
       line['subsection_name'] AS subsection_name,
       line['ledger1_account']::INT AS ledger1_account,
       line['ledger1_account_name'] AS ledger1_account_name,
       line['ledger_account']::BIGINT AS ledger_account,
       line['ledger_account_name'] AS ledger_account_name,
       line['characteristic'] AS characteristic,
       line['is_resident']::INT AS is_resident,
       line['is_reserve']::INT AS is_reserve,
       line['is_reserved']::INT AS is_reserved,
       line['is_loan']::INT AS is_loan,
       line['is_reserved_assets']::INT AS is_reserved_assets,
       line['is_overdue']::INT AS is_overdue,
       line['is_interests']::INT AS is_interests,
       line['pair_account'] AS pair_account,
       line['start_date']::DATE AS start_date,
       line['end_date']::DATE AS end_date,
       line['is_rub_only']::INT AS is_rub_only,
       line['min_term'] AS min_term,
       line['min_term_measure'] AS min_term_measure,
       line['max_term'] AS max_term,
       line['max_term_measure'] AS max_term_measure,
       line['ledger_acc_full_name_translit'] AS ledger_acc_full_name_translit,
       line['is_revaluation'] AS is_revaluation,
       line['is_correct'] AS is_correct
FROM $upserted_rows WHERE target = 'md_ledger_account_s'
