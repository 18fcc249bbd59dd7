-- uses: function_rows
SELECT
    entity,
    year,
    (sum(amount) FILTER (stage = 'Despesas Empenhadas'))::DECIMAL(28, 2) AS committed,
    (sum(amount) FILTER (stage = 'Despesas Pagas'))::DECIMAL(28, 2) AS paid,
    (committed - paid)::DECIMAL(28, 2) AS unpaid,
    (paid * 10000)::HUGEINT / nullif(committed * 100, 0)::HUGEINT AS execution_pct
FROM function_rows
WHERE entity IS NOT NULL
GROUP BY entity, year
HAVING bool_or(stage = 'Despesas Empenhadas') AND bool_or(stage = 'Despesas Pagas')
