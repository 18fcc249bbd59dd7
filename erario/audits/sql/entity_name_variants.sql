SELECT
    entity_code,
    entity,
    count(*) AS row_count,
    min(year) AS first_year,
    max(year) AS last_year,
    count(*) OVER (PARTITION BY entity_code) AS variant_count,
    row_number() OVER (PARTITION BY entity_code ORDER BY count(*) DESC, entity) = 1 AS is_main
FROM ledger
WHERE entity_code IS NOT NULL AND entity IS NOT NULL
GROUP BY entity_code, entity
QUALIFY variant_count > 1
