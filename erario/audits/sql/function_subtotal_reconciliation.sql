-- uses: labelled_ledger
SELECT
    entity_code,
    year,
    stage,
    function_code,
    coalesce(sum(amount) FILTER (account_kind = 'funcao'), 0)::DECIMAL(28, 2) AS function_total,
    coalesce(sum(amount) FILTER (account_kind <> 'funcao'), 0)::DECIMAL(28, 2) AS detail_total,
    (function_total - detail_total)::DECIMAL(28, 2) AS gap
FROM labelled_ledger
WHERE entity_code IS NOT NULL AND stage IS NOT NULL AND function_code IS NOT NULL
GROUP BY entity_code, year, stage, function_code
HAVING gap <> 0
