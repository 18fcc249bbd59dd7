-- The ledger with the level and codes of each row's label.
-- uses: account_labels
SELECT l.*, a.* EXCLUDE (account)
FROM ledger l
JOIN account_labels a ON a.account IS NOT DISTINCT FROM l.account
