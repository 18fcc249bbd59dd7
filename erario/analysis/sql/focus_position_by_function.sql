-- uses: per_capita_spending
SELECT
    entity,
    account,
    population,
    per_capita,
    rank() OVER (PARTITION BY account ORDER BY per_capita DESC) AS place,
    count(*) OVER (PARTITION BY account) AS ranked_count,
    median(per_capita) OVER (PARTITION BY account) AS median_per_capita,
    CASE sign(per_capita - median_per_capita) WHEN 1 THEN 'above' WHEN 0 THEN 'at' ELSE 'below' END AS standing
FROM per_capita_spending
WHERE per_capita IS NOT NULL
QUALIFY contains(entity, 'Tavoraió')
