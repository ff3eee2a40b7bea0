SELECT from_date, to_date, chapter, ledger_account, characteristic, COLUMNS('balance_out_') FROM $form101
