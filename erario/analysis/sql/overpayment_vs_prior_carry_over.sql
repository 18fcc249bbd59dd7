-- uses: cell_balances
SELECT
    c.entity_code,
    c.function_code,
    c.year,
    c.committed::DECIMAL(28, 2) AS committed,
    c.paid::DECIMAL(28, 2) AS paid,
    (c.paid - c.committed)::DECIMAL(28, 2) AS excess,
    p.carried::DECIMAL(28, 2) AS prior_carried,
    CASE
        WHEN p.carried IS NULL THEN 'no_prior_year'
        WHEN p.carried >= excess THEN 'covered'
        ELSE 'not_covered'
    END AS verdict
FROM cell_balances c
LEFT JOIN cell_balances p
    ON p.entity_code = c.entity_code AND p.function_code = c.function_code AND p.year = c.year - 1
WHERE c.committed > 0 AND c.paid > c.committed
