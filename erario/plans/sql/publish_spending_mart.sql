-- uses: labelled_ledger, coverage_status_chart
WITH usable AS (
    SELECT * FROM labelled_ledger
    WHERE function_code IS NOT NULL AND stage IN (
        'Despesas Empenhadas', 'Despesas Liquidadas', 'Despesas Pagas',
        'Inscrição de Restos a Pagar Não Processados', 'Inscrição de Restos a Pagar Processados'
    )
),
facts AS (
    SELECT
        entity_code, year, stage, function_code,
        coalesce(subfunction_code, 'rest') AS part, sum(coalesce(amount, 0)) AS money
    FROM usable
    WHERE account_kind <> 'funcao'
    GROUP BY ALL
    UNION ALL
    SELECT
        entity_code, year, stage, function_code,
        'unallocated', sum(if(account_kind = 'funcao', amount, -amount)) AS gap
    FROM usable
    GROUP BY entity_code, year, stage, function_code
    HAVING count(amount) FILTER (account_kind = 'funcao') > 0 AND gap <> 0
),
populations AS (SELECT entity_code, year, max(population) AS population FROM ledger WHERE population > 0 GROUP BY ALL)
SELECT
    entity_code, year, stage, function_code, part AS subfunction_code, money::DECIMAL(28, 2) AS amount,
    entity, state, function_name, population, is_complete
FROM facts
LEFT JOIN municipalities USING (entity_code)
LEFT JOIN budget_functions USING (function_code)
LEFT JOIN populations USING (entity_code, year)
JOIN coverage_status_chart USING (year)
