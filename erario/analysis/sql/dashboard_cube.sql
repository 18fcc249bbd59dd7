-- uses: function_rows
SELECT
    entity_code,
    function_code,
    year,
    (sum(amount) FILTER (stage = 'Despesas Empenhadas'))::DECIMAL(28, 2) AS committed,
    (sum(amount) FILTER (stage = 'Despesas Pagas'))::DECIMAL(28, 2) AS paid,
    count(DISTINCT entity_code) AS entity_count,
    100 * paid::DOUBLE / nullif(committed, 0) AS execution_pct
FROM function_rows
WHERE entity_code IS NOT NULL AND stage IN ('Despesas Empenhadas', 'Despesas Pagas')
GROUP BY CUBE (entity_code, function_code, year)
HAVING count(*) > 0
