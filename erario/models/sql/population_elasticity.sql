-- uses: cells
SELECT
    year,
    function_code,
    count(*) AS entity_count,
    regr_slope(ln(paid), ln(population)) AS elasticity,
    regr_intercept(ln(paid), ln(population)) AS intercept,
    CASE WHEN count(DISTINCT paid) > 1 THEN regr_r2(ln(paid), ln(population)) END AS r_squared
FROM cells
WHERE paid > 0 AND population > 0
GROUP BY year, function_code
HAVING count(DISTINCT population) >= 3
