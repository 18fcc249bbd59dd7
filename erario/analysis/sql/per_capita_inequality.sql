-- uses: cell_per_capita
WITH compared AS (
    SELECT
        *,
        paid::DOUBLE / nullif(sum(paid) OVER everyone, 0) AS share,
        sum(paid) OVER own_state / sum(population) OVER own_state AS state_level,
        sum(paid) OVER everyone / sum(population) OVER everyone AS overall_level
    FROM cell_per_capita
    LEFT JOIN municipalities USING (entity_code)
    WHERE paid >= 0
    WINDOW everyone AS (PARTITION BY year, function_code), own_state AS (PARTITION BY year, function_code, state)
)
SELECT
    year,
    function_code,
    count(*) AS entity_count,
    count(DISTINCT [state]) AS state_count,
    sum(CASE WHEN paid > 0 THEN share * ln(per_capita / overall_level) END) AS theil,
    sum(CASE WHEN paid > 0 THEN share * ln(state_level / overall_level) END) AS between_states,
    sum(CASE WHEN paid > 0 THEN share * ln(per_capita / state_level) END) AS within_states
FROM compared
GROUP BY year, function_code
