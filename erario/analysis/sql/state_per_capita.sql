-- uses: cell_per_capita
SELECT
    state,
    year,
    function_code,
    count(*) AS entity_count,
    sum(c.paid)::DECIMAL(28, 2) AS paid,
    sum(c.population)::BIGINT AS population,
    sum(c.paid)::DOUBLE / sum(c.population) AS per_capita
FROM cell_per_capita c
LEFT JOIN municipalities USING (entity_code)
GROUP BY state, year, function_code
