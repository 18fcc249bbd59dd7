-- uses: cell_per_capita
SELECT *, if(per_capita > q3, 'high', 'low') AS side
FROM (
    SELECT
        entity_code,
        function_code,
        year,
        per_capita,
        quantile_cont(per_capita, 0.25) OVER (PARTITION BY year, function_code) AS q1,
        quantile_cont(per_capita, 0.75) OVER (PARTITION BY year, function_code) AS q3
    FROM cell_per_capita
)
WHERE per_capita NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
