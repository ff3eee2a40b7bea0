SELECT from_date, to_date, chapter, ledger_account, characteristic, COLUMNS('turn_') FROM $form101
