-- uses: cells
SELECT
    entity_code,
    year,
    function_code,
    committed::DECIMAL(28, 2) AS committed,
    verified::DECIMAL(28, 2) AS verified,
    paid::DECIMAL(28, 2) AS paid,
    carried_unverified::DECIMAL(28, 2) AS carried_unverified,
    carried_verified::DECIMAL(28, 2) AS carried_verified,
    CASE WHEN sum(paid) OVER own > 0 THEN 100 * paid::DOUBLE / sum(paid) OVER own END AS paid_share_pct
FROM cells
WHERE list_has_any(stages, [
    'Despesas Empenhadas', 'Despesas Liquidadas', 'Despesas Pagas',
    'Inscrição de Restos a Pagar Não Processados', 'Inscrição de Restos a Pagar Processados'
])
WINDOW own AS (PARTITION BY entity_code, year)
