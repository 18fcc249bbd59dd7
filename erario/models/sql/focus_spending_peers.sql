-- uses: spending_profiles, function_rows, reference_year
WITH lengths AS (SELECT entity_code, sqrt(sum(paid * paid)) AS length FROM spending_profiles GROUP BY entity_code),
focus AS (
    SELECT *
    FROM lengths
    WHERE entity_code IN (
        SELECT entity_code
        FROM function_rows SEMI JOIN reference_year USING (year)
        WHERE stage = 'Despesas Pagas' AND contains(entity, 'Tavoraió')
    )
),
pairs AS (
    SELECT
        f.entity_code,
        p.entity_code AS peer_code,
        (
            SELECT coalesce(sum(a.paid * b.paid), 0)
            FROM spending_profiles a JOIN spending_profiles b USING (function_code)
            WHERE a.entity_code = f.entity_code AND b.entity_code = p.entity_code
        ) / (f.length * p.length) AS similarity
    FROM focus f
    JOIN lengths p ON p.entity_code <> f.entity_code
)
SELECT
    entity_code,
    row_number() OVER (PARTITION BY entity_code ORDER BY round(similarity, 9) DESC, peer_code) AS place,
    peer_code,
    similarity
FROM pairs
QUALIFY place <= 10
