-- uses: cell_per_capita, reference_year
SELECT
    entity_code,
    function_code,
    count(*) AS year_count,
    regr_slope(per_capita, c.year - r.year) AS slope,
    r.year + 1 AS forecast_year,
    avg(per_capita) + slope * avg(r.year + 1 - c.year) AS forecast
FROM cell_per_capita c
JOIN reference_year r ON c.year <= r.year
GROUP BY entity_code, function_code, r.year
HAVING count(*) >= 3
