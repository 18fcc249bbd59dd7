-- uses: filed_lines
SELECT
    entity_code,
    year,
    function_code,
    filing_id,
    (sum(amount) FILTER (stage = 'Despesas Empenhadas'))::DECIMAL(28, 2) AS committed,
    (sum(amount) FILTER (stage = 'Despesas Pagas'))::DECIMAL(28, 2) AS paid,
    sign(paid) * sign(committed)
        * ((abs(paid) * 200000 + abs(committed) * 100)::HUGEINT // nullif(abs(committed) * 200, 0)::HUGEINT)
        / 10 AS execution_pct
FROM filed_lines
WHERE in_force AND account_kind = 'funcao'
GROUP BY entity_code, year, function_code, filing_id
HAVING bool_or(stage = 'Despesas Empenhadas') AND bool_or(stage = 'Despesas Pagas')
