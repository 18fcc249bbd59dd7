-- uses: cells
SELECT
    year,
    function_code,
    row_number() OVER (payers ORDER BY paid DESC, entity_code) AS place,
    entity_code,
    paid::DECIMAL(28, 2) AS paid,
    CASE WHEN sum(paid) OVER payers > 0 THEN 100 * paid::DOUBLE / sum(paid) OVER payers END AS share_pct
FROM cells
WHERE paid IS NOT NULL
WINDOW payers AS (PARTITION BY year, function_code)
QUALIFY place <= 10
