-- uses: labelled_ledger
SELECT
    account_kind,
    stage,
    count(*) AS row_count,
    count(DISTINCT entity) AS entity_count,
    sum(amount)::DECIMAL(28, 2) AS amount_sum
FROM labelled_ledger
WHERE year = 2024
GROUP BY account_kind, stage
