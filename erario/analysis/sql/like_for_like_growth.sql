-- uses: cells
WITH payments AS (SELECT * FROM cells WHERE paid IS NOT NULL),
totals AS (SELECT year, function_code, sum(paid) AS paid FROM payments GROUP BY ALL),
panels AS (
    SELECT
        c.year,
        c.function_code,
        count(*) AS panel_count,
        sum(c.paid)::DECIMAL(28, 2) AS paid,
        sum(p.paid)::DECIMAL(28, 2) AS prior_paid
    FROM payments c
    JOIN payments p ON p.entity_code = c.entity_code AND p.function_code = c.function_code AND p.year = c.year - 1
    GROUP BY ALL
)
SELECT
    g.*,
    CASE WHEN g.prior_paid > 0 THEN 100 * (g.paid - g.prior_paid)::DOUBLE / g.prior_paid END AS growth_pct,
    CASE WHEN p.paid > 0 THEN 100 * (c.paid - p.paid)::DOUBLE / p.paid END AS naive_growth_pct
FROM panels g
JOIN totals c ON c.function_code = g.function_code AND c.year = g.year
JOIN totals p ON p.function_code = g.function_code AND p.year = g.year - 1
