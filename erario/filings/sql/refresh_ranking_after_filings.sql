-- Rebuilds the ranking in full from the merged ledger.
-- uses: execution_ranking, merge_late_filings
WITH merged_years AS (
    SELECT
        entity,
        100 * (sum(amount) FILTER (stage = 'Despesas Pagas'))::DOUBLE
            / nullif(sum(amount) FILTER (stage = 'Despesas Empenhadas'), 0) AS rate
    FROM merge_late_filings
    WHERE account_kind = 'funcao' AND entity IS NOT NULL
    GROUP BY entity, year
    HAVING bool_or(stage = 'Despesas Empenhadas') AND bool_or(stage = 'Despesas Pagas')
),
merged_ranking AS (
    SELECT entity, round(avg(rate)::DECIMAL(38, 11), 1)::DOUBLE AS after_pct FROM merged_years GROUP BY entity
)
SELECT
    entity,
    mean_execution_pct AS before_pct,
    after_pct,
    if(before_pct IS NULL, NULL, rank() OVER (ORDER BY before_pct DESC NULLS LAST)) AS before_place,
    if(after_pct IS NULL, NULL, rank() OVER (ORDER BY after_pct DESC NULLS LAST)) AS after_place,
    before_place - after_place AS places_gained
FROM execution_ranking
FULL JOIN merged_ranking USING (entity)
