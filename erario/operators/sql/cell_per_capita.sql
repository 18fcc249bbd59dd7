-- uses: cells
SELECT entity_code, function_code, year, paid, population, paid::DOUBLE / population AS per_capita
FROM cells
WHERE paid IS NOT NULL AND population > 0
