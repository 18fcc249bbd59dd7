-- uses: cell_per_capita, reference_year
SELECT
    *,
    count(*) OVER peers AS peer_count,
    median(per_capita) OVER peers AS band_median,
    CASE WHEN band_median > 0 THEN per_capita / band_median END AS ratio_to_median
FROM (
    SELECT
        entity_code,
        function_code,
        CASE
            WHEN population < 20000 THEN 'small'
            WHEN population < 100000 THEN 'medium'
            WHEN population < 500000 THEN 'large'
            ELSE 'metro'
        END AS band,
        per_capita
    FROM cell_per_capita
    SEMI JOIN reference_year USING (year)
)
WINDOW peers AS (PARTITION BY band, function_code)
