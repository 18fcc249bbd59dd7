-- uses: execution_ranking, yearly_execution_rate, reporting_coverage
SELECT
    entity,
    mean_execution_pct AS before_pct,
    after_pct,
    if(before_pct IS NULL, NULL, rank() OVER (ORDER BY before_pct DESC NULLS LAST)) AS before_place,
    if(after_pct IS NULL, NULL, rank() OVER (ORDER BY after_pct DESC NULLS LAST)) AS after_place,
    before_place - after_place AS places_gained
FROM execution_ranking
LEFT JOIN (
    SELECT entity, round(avg(execution_pct)::DECIMAL(38, 11), 1)::DOUBLE AS after_pct
    FROM yearly_execution_rate
    JOIN reporting_coverage USING (year)
    WHERE entity_count >= 25
    GROUP BY entity
) USING (entity)
