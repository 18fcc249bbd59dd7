-- uses: execution_rate, per_capita_spending, reference_year
SELECT
    'execution_rate' AS report,
    row_number() OVER (ORDER BY year DESC, account, execution_pct DESC NULLS LAST, entity)::INT AS row_no,
    entity, account, year, paid, execution_pct AS figure
FROM execution_rate
QUALIFY row_no <= 20
UNION ALL
SELECT
    'per_capita_spending',
    row_number() OVER (
        ORDER BY account, per_capita DESC NULLS LAST, entity NULLS LAST, population NULLS LAST
    )::INT AS row_no,
    entity, account, (SELECT year FROM reference_year), paid, per_capita
FROM per_capita_spending
QUALIFY row_no <= 20
