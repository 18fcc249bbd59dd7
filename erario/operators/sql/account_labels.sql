-- Every label of the ledger and the filings, with its level and codes.
SELECT
    account,
    stripped,
    CASE
        WHEN stripped IN ('Despesas Exceto Intraorçamentárias', 'Despesas Intraorçamentárias') THEN 'agregado'
        WHEN starts_with(stripped, 'FU') AND contains(stripped, 'Demais Subfunções') THEN 'agregado_subfuncao'
        WHEN regexp_matches(stripped, '^[0-9]{2}\.[0-9]{3}[\t-\r\x{85}\pZ]*-') THEN 'subfuncao'
        WHEN regexp_matches(stripped, '^[0-9]{2}[\t-\r\x{85}\pZ]*-') THEN 'funcao'
        ELSE 'outro'
    END AS account_kind,
    CASE
        WHEN account_kind IN ('funcao', 'subfuncao') THEN substr(stripped, 1, 2)
        WHEN account_kind = 'agregado_subfuncao' THEN nullif(regexp_extract(stripped, '^FU([0-9]{2})', 1), '')
    END AS function_code,
    CASE WHEN account_kind = 'subfuncao' THEN substr(stripped, 4, 3) END AS subfunction_code
FROM (
    SELECT account, regexp_replace(account, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS stripped
    FROM (SELECT account FROM ledger UNION SELECT account FROM late_filings)
)
