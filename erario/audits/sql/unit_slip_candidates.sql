-- uses: labelled_ledger, cells, function_subtotal_reconciliation
WITH inflated AS (
    SELECT entity_code, year, sum(committed)::DOUBLE AS size, median(size) OVER other_years AS usual
    FROM cells
    GROUP BY entity_code, year
    WINDOW other_years AS (
        PARTITION BY entity_code ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
    QUALIFY usual > 0 AND size BETWEEN usual * 100 / 3 AND usual * 300
)
SELECT entity_code, year, stage, account, amount, (amount * 0.01)::DECIMAL(18, 2) AS corrected_amount, evidence
FROM (
    SELECT l.*, 'other_years' AS evidence
    FROM labelled_ledger l SEMI JOIN inflated USING (entity_code, year)
    WHERE amount <> 0
    UNION ALL
    SELECT l.*, 'subtotal'
    FROM labelled_ledger l JOIN function_subtotal_reconciliation USING (entity_code, year, stage, function_code)
    WHERE gap = if(account_kind = 'funcao', 0.99, -0.99) * amount::DECIMAL(28, 2)
)
