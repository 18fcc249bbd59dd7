-- A run is named after the latest low year that does not follow another low year.
-- uses: cell_rates
WITH low AS (
    SELECT *, year - 1 IS DISTINCT FROM lag(year) OVER (PARTITION BY entity_code, function_code ORDER BY year) AS opens
    FROM cell_rates
    WHERE paid * 10 < committed * 9
),
runs AS (
    SELECT *, max(year) FILTER (opens) OVER (PARTITION BY entity_code, function_code ORDER BY year) AS first_year
    FROM low
)
SELECT
    entity_code,
    function_code,
    first_year,
    max(year) AS last_year,
    count(*)::INT AS year_count,
    sum(committed - paid)::DECIMAL(28, 2) AS unpaid,
    min(rate) AS lowest_pct
FROM runs
GROUP BY entity_code, function_code, first_year
HAVING count(*) >= 3
