-- uses: cells, reference_year
WITH payments AS (
    SELECT
        r.year + 1 AS year,
        function_code,
        paid,
        c.year = r.year AS is_base,
        EXISTS (SELECT 1 FROM ledger l WHERE l.entity_code = c.entity_code AND l.year = r.year + 1) AS is_reporter
    FROM cells c
    JOIN reference_year r ON c.year IN (r.year, r.year + 1)
    WHERE list_contains(stages, 'Despesas Pagas')
)
SELECT
    year,
    function_code,
    coalesce(sum(paid) FILTER (NOT is_base), 0)::DECIMAL(28, 2) AS reported_paid,
    coalesce(sum(paid) FILTER (is_base AND is_reporter), 0)::DECIMAL(28, 2) AS reporter_base,
    coalesce(sum(paid) FILTER (is_base AND NOT is_reporter), 0)::DECIMAL(28, 2) AS missing_base,
    CASE WHEN reporter_base > 0 THEN reported_paid * (1 + missing_base::DOUBLE / reporter_base) END AS estimated_paid
FROM payments
GROUP BY year, function_code
HAVING bool_or(is_base)
