-- uses: labelled_ledger, filed_lines
WITH then_in_force AS (
    SELECT *
    FROM filed_lines
    WHERE received_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
    QUALIFY rank() OVER (PARTITION BY entity_code, year ORDER BY filed_at DESC, filing_id DESC) = 1
),
merged AS (
    SELECT * FROM labelled_ledger ANTI JOIN then_in_force USING (entity_code, year)
    UNION ALL BY NAME
    SELECT * FROM then_in_force
)
SELECT
    year,
    entity,
    account,
    population,
    sum(amount)::DECIMAL(28, 2) AS paid,
    sign(paid) * sign(population)
        * (((abs(paid) * 200)::HUGEINT + abs(population)) // nullif(abs(population)::HUGEINT * 2, 0))
        / 100 AS per_capita
FROM merged
WHERE stage = 'Despesas Pagas'
    AND account_kind = 'funcao'
    AND year = (SELECT year FROM merged GROUP BY year HAVING count(DISTINCT entity) >= 25 ORDER BY year DESC LIMIT 1)
GROUP BY year, entity, account, population
