-- uses: labelled_ledger
SELECT
    entity_code,
    year,
    stage,
    coalesce(sum(amount) FILTER (account_kind = 'agregado'), 0)::DECIMAL(28, 2) AS declared_total,
    coalesce(sum(amount) FILTER (account_kind = 'funcao'), 0)::DECIMAL(28, 2) AS function_total,
    (declared_total - function_total)::DECIMAL(28, 2) AS gap,
    CASE
        WHEN count(*) FILTER (account_kind = 'agregado') = 0 THEN 'no_total'
        WHEN count(*) FILTER (account_kind = 'funcao') = 0 THEN 'no_functions'
        WHEN gap = 0 THEN 'balanced'
        ELSE 'unbalanced'
    END AS status
FROM labelled_ledger
WHERE entity_code IS NOT NULL AND stage IS NOT NULL AND account_kind IN ('agregado', 'funcao')
GROUP BY entity_code, year, stage
