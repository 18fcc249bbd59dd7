SELECT
    entity,
    year,
    stage,
    account,
    count(*) AS row_count,
    count(DISTINCT amount) AS distinct_amounts,
    sum(amount)::DECIMAL(28, 2) AS amount_sum,
    (sum(amount) - sum(DISTINCT amount))::DECIMAL(28, 2) AS repeated_amount
FROM ledger
GROUP BY entity, year, stage, account
HAVING count(*) > 1
