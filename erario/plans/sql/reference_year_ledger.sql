-- uses: labelled_ledger, reference_year
SELECT * EXCLUDE (stripped, function_code, subfunction_code)
FROM labelled_ledger
SEMI JOIN reference_year USING (year)
