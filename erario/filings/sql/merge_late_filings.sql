-- uses: labelled_ledger, filed_lines
SELECT entity, entity_code, state, population, stage, account, account_id, amount, year, account_kind, filing_id
FROM (
    SELECT * FROM labelled_ledger ANTI JOIN filed_lines USING (entity_code, year)
    UNION ALL BY NAME
    SELECT * FROM filed_lines WHERE in_force
)
