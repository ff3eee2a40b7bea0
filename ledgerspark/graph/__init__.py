"""Graph analytics on the ledger, with edges directed from the debit account to the credit account."""
