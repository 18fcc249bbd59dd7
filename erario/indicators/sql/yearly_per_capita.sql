-- Paid per inhabitant by name and label in every year, rounded in whole numbers.
-- uses: function_rows
SELECT
    year,
    entity,
    account,
    population,
    sum(amount)::DECIMAL(28, 2) AS paid,
    sign(paid) * sign(population)
        * (((abs(paid) * 200)::HUGEINT + abs(population)) // nullif(abs(population)::HUGEINT * 2, 0))
        / 100 AS per_capita
FROM function_rows
WHERE stage = 'Despesas Pagas'
GROUP BY year, entity, account, population
