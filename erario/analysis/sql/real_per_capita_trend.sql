-- uses: per_capita_trend
WITH prices AS (SELECT year, "index"::DOUBLE AS level FROM price_index WHERE "index" > 0),
deflated AS (
    SELECT entity_code, function_code, t.year, per_capita,
        per_capita * (SELECT level FROM prices WHERE year = 2024) / level AS real_per_capita
    FROM per_capita_trend t LEFT JOIN prices p ON p.year = t.year
),
bases AS (SELECT * FROM deflated WHERE real_per_capita > 0)
SELECT
    c.*,
    100 * (c.real_per_capita / p.real_per_capita - 1) AS real_change_pct,
    100 * c.real_per_capita / b.real_per_capita AS real_index_2020
FROM deflated c
LEFT JOIN bases p ON p.entity_code = c.entity_code AND p.function_code = c.function_code AND p.year = c.year - 1
LEFT JOIN bases b ON b.entity_code = c.entity_code AND b.function_code = c.function_code AND b.year = 2020
