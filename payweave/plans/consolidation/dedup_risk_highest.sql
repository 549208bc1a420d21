SELECT * FROM account_flags
