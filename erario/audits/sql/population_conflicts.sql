SELECT
    entity_code,
    year,
    count(*) AS row_count,
    count(*) FILTER (population IS NULL OR population <= 0) AS unusable_rows,
    count(DISTINCT population) AS distinct_populations,
    min(population) AS min_population,
    max(population) AS max_population
FROM ledger
WHERE entity_code IS NOT NULL
GROUP BY entity_code, year
HAVING distinct_populations > 1 OR unusable_rows > 0
