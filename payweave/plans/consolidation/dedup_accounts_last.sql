SELECT * FROM account_dates
