-- uses: cell_per_capita
WITH chosen AS (
    SELECT * FROM cell_per_capita WHERE function_code IN ('10', '12') AND year BETWEEN 2020 AND 2024
),
bases AS (SELECT * FROM chosen WHERE per_capita > 0)
SELECT
    c.entity_code,
    c.function_code,
    c.year,
    c.per_capita,
    100 * (c.per_capita / p.per_capita - 1) AS change_pct,
    100 * c.per_capita / b.per_capita AS index_2020
FROM chosen c
LEFT JOIN bases p ON p.entity_code = c.entity_code AND p.function_code = c.function_code AND p.year = c.year - 1
LEFT JOIN bases b ON b.entity_code = c.entity_code AND b.function_code = c.function_code AND b.year = 2020
