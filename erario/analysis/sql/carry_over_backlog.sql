-- Walks through each series year by year.
-- uses: cell_balances
WITH RECURSIVE steps AS (
    SELECT
        entity_code, function_code, year, carried,
        greatest(paid - committed, 0) AS excess,
        row_number() OVER (PARTITION BY entity_code, function_code ORDER BY year) AS step
    FROM cell_balances
),
rolled AS (
    SELECT *, 0::DECIMAL(38, 2) AS opening FROM steps WHERE step = 1
    UNION ALL
    SELECT s.*, greatest(r.opening - least(r.excess, r.opening) + r.carried, 0)
    FROM rolled r
    JOIN steps s ON s.entity_code = r.entity_code AND s.function_code = r.function_code AND s.step = r.step + 1
)
SELECT
    entity_code,
    function_code,
    year,
    opening::DECIMAL(28, 2) AS opening,
    carried::DECIMAL(28, 2) AS carried,
    excess::DECIMAL(28, 2) AS excess,
    least(excess, opening)::DECIMAL(28, 2) AS settled,
    (excess - settled)::DECIMAL(28, 2) AS unexplained,
    greatest(opening - settled + carried, 0)::DECIMAL(28, 2) AS closing
FROM rolled
