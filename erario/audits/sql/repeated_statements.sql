-- uses: labelled_ledger
SELECT
    entity_code,
    year,
    count(*) FILTER (copy_no = 1) AS line_count,
    min(copies) AS times_loaded,
    (sum(if(copy_no > 1, amount, 0 * amount)) FILTER (stage = 'Despesas Pagas' AND account_kind = 'funcao'))
        ::DECIMAL(28, 2) AS overstated_paid
FROM (
    SELECT *, row_number() OVER same_line AS copy_no, count(*) OVER same_line AS copies
    FROM labelled_ledger
    WHERE entity_code IS NOT NULL
    WINDOW same_line AS (PARTITION BY entity_code, year, stage, account, amount)
)
GROUP BY entity_code, year
HAVING times_loaded > 1
