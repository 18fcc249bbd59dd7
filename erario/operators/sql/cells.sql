-- Each stage's sum per municipality code, function code and year.
-- uses: function_rows
SELECT
    entity_code,
    function_code,
    year,
    sum(amount) FILTER (stage = 'Despesas Empenhadas') AS committed,
    sum(amount) FILTER (stage = 'Despesas Liquidadas') AS verified,
    sum(amount) FILTER (stage = 'Despesas Pagas') AS paid,
    sum(amount) FILTER (stage = 'Inscrição de Restos a Pagar Não Processados') AS carried_unverified,
    sum(amount) FILTER (stage = 'Inscrição de Restos a Pagar Processados') AS carried_verified,
    max(population) FILTER (stage = 'Despesas Pagas') AS population,
    list(DISTINCT stage) AS stages
FROM function_rows
WHERE entity_code IS NOT NULL
GROUP BY entity_code, function_code, year
