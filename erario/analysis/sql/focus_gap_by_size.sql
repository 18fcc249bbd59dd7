-- uses: cell_per_capita
SELECT
    entity_code,
    function_code,
    year,
    CASE WHEN sum(paid) OVER everyone > 0 THEN paid / avg(paid) OVER everyone END AS paid_ratio,
    population / avg(population) OVER everyone AS size_ratio,
    CASE WHEN sum(paid) OVER everyone > 0
        THEN per_capita / (sum(paid) OVER everyone / sum(population) OVER everyone)
    END AS level_ratio
FROM cell_per_capita
WHERE function_code IN ('10', '12') AND year BETWEEN 2020 AND 2024
WINDOW everyone AS (PARTITION BY function_code, year)
QUALIFY entity_code IN (
    SELECT entity_code FROM ledger WHERE year BETWEEN 2020 AND 2024 AND contains(entity, 'Tavoraió')
)
