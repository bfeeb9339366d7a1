SELECT * FROM $accepted_transactions
