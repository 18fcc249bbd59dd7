-- Lists every code that each code can reach.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT entity, entity_code FROM ledger WHERE entity IS NOT NULL AND entity_code IS NOT NULL
),
reach AS (
    SELECT entity_code, entity_code AS reached FROM pairs
    UNION
    SELECT r.entity_code, b.entity_code
    FROM reach r
    JOIN pairs a ON a.entity_code = r.reached
    JOIN pairs b ON b.entity = a.entity
)
SELECT
    entity,
    entity_code,
    cluster_code,
    count(DISTINCT entity) OVER (PARTITION BY cluster_code) AS name_count,
    count(DISTINCT entity_code) OVER (PARTITION BY cluster_code) AS code_count
FROM pairs
JOIN (SELECT entity_code, min(reached) AS cluster_code FROM reach GROUP BY entity_code) USING (entity_code)
