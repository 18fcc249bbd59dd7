-- uses: cells
SELECT
    entity_code,
    function_code,
    year,
    coalesce(committed, 0) AS committed,
    coalesce(verified, 0) AS verified,
    coalesce(paid, 0) AS paid,
    coalesce(carried_unverified, 0) + coalesce(carried_verified, 0) AS carried
FROM cells
