-- uses: labelled_ledger
SELECT * FROM labelled_ledger WHERE account_kind = 'funcao'
