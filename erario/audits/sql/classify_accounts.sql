-- uses: labelled_ledger
SELECT account, account_kind, function_code, subfunction_code, count(*) AS row_count
FROM labelled_ledger
GROUP BY ALL
