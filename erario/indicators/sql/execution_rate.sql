-- The rate is rounded in whole numbers, so it is exact.
-- uses: function_rows
SELECT
    entity,
    account,
    year,
    (sum(amount) FILTER (stage = 'Despesas Empenhadas'))::DECIMAL(28, 2) AS committed,
    (sum(amount) FILTER (stage = 'Despesas Pagas'))::DECIMAL(28, 2) AS paid,
    sign(paid) * sign(committed)
        * ((abs(paid) * 200000 + abs(committed) * 100)::HUGEINT // nullif(abs(committed) * 200, 0)::HUGEINT)
        / 10 AS execution_pct
FROM function_rows
WHERE entity IS NOT NULL
GROUP BY entity, account, year
HAVING bool_or(stage = 'Despesas Empenhadas') AND bool_or(stage = 'Despesas Pagas')
