-- uses: cell_rates
SELECT
    *,
    rank() OVER (PARTITION BY function_code, year ORDER BY execution_pct DESC) AS place,
    count(*) OVER (PARTITION BY function_code, year) AS ranked_count
FROM (
    SELECT
        entity_code,
        function_code,
        year,
        sign(paid) * ((abs(paid) * 200000 + committed * 100)::HUGEINT // (committed * 200)::HUGEINT)
            / 10 AS execution_pct
    FROM cell_rates
)
