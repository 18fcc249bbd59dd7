-- uses: cell_rates
SELECT
    function_code,
    count(*) AS entity_count,
    first(entity_code ORDER BY score DESC, entity_code) AS best_entity_code,
    max(score) AS best_pct,
    first(entity_code ORDER BY score, entity_code) AS worst_entity_code,
    min(score) AS worst_pct
FROM (
    SELECT entity_code, function_code, round(avg(rate)::DECIMAL(38, 11), 1)::DOUBLE AS score
    FROM cell_rates
    GROUP BY entity_code, function_code
)
GROUP BY function_code
