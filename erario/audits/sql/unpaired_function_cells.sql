-- uses: function_rows
SELECT
    entity,
    account,
    year,
    if(min(stage) = 'Despesas Pagas', 'committed', 'paid') AS missing_stage,
    count(*) AS row_count,
    sum(amount)::DECIMAL(28, 2) AS amount_sum
FROM function_rows
WHERE entity IS NOT NULL AND stage IN ('Despesas Empenhadas', 'Despesas Pagas')
GROUP BY entity, account, year
HAVING count(DISTINCT stage) = 1
