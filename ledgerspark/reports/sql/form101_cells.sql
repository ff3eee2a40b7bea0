-- Form 101 with a row per line and measure.
FROM (SELECT ledger_account, characteristic, COLUMNS('_(rub|val|total)')::DECIMAL(32, 10) FROM $form101)
UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS('_(rub|val|total)')))
