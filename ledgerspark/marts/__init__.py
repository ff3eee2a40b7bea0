"""DataFrame transformations for the ledger data marts: rates, turnover, balances and Form 101."""
