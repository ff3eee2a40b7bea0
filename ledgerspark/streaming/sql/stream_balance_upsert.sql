FROM $load_balances
