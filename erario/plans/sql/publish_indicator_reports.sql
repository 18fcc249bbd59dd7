-- uses: reporting_coverage, execution_rate, execution_ranking
-- uses: per_capita_spending, focus_vs_mean, subfunction_breakdown
SELECT report, year, entity, account, population, committed, paid, figure::DOUBLE AS figure
FROM (
    SELECT 'reporting_coverage' AS report, year, entity_count AS figure FROM reporting_coverage
    UNION ALL BY NAME
    SELECT 'execution_rate' AS report, *, execution_pct AS figure FROM execution_rate
    UNION ALL BY NAME
    SELECT 'execution_ranking' AS report, entity, mean_execution_pct AS figure FROM execution_ranking
    UNION ALL BY NAME
    SELECT 'per_capita_spending' AS report, *, per_capita AS figure FROM per_capita_spending
    UNION ALL BY NAME
    SELECT 'focus_vs_mean' AS report, year, account, focus_paid AS paid, mean_paid AS figure FROM focus_vs_mean
    UNION ALL BY NAME
    SELECT 'subfunction_breakdown' AS report, * FROM subfunction_breakdown
)
