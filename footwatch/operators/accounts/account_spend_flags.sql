SELECT * FROM account_profiles
