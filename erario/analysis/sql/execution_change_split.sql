-- uses: cell_rates
WITH paired AS (
    SELECT
        c.*,
        p.committed AS prior_committed,
        p.paid AS prior_paid,
        p.rate AS prior_rate,
        c.committed::DOUBLE / sum(c.committed) OVER own_year AS weight,
        p.committed::DOUBLE / sum(p.committed) OVER own_year AS prior_weight
    FROM cell_rates c
    JOIN cell_rates p ON p.entity_code = c.entity_code AND p.function_code = c.function_code AND p.year = c.year - 1
    WINDOW own_year AS (PARTITION BY c.entity_code, c.year)
)
SELECT
    entity_code,
    year,
    count(*) AS function_count,
    100 * sum(prior_paid)::DOUBLE / sum(prior_committed) AS prior_execution_pct,
    100 * sum(paid)::DOUBLE / sum(committed) AS execution_pct,
    sum((weight + prior_weight) / 2 * (rate - prior_rate)) AS rate_effect,
    sum((rate + prior_rate) / 2 * (weight - prior_weight)) AS mix_effect
FROM paired
GROUP BY entity_code, year
