-- uses: reporting_coverage
WITH arrivals AS (
    SELECT year, list(arrived_at ORDER BY arrived_at) AS instants
    FROM (
        SELECT year, min(received_at) AS arrived_at
        FROM late_filings ANTI JOIN ledger USING (year, entity)
        WHERE entity IS NOT NULL
        GROUP BY year, entity
    )
    GROUP BY year
)
SELECT
    year,
    coalesce(entity_count, 0) AS loaded_count,
    loaded_count + coalesce(len(instants), 0) AS final_count,
    CASE
        WHEN loaded_count >= 25 THEN 'complete_at_load'
        WHEN final_count >= 25 THEN 'completed_late'
        ELSE 'incomplete'
    END AS status,
    CASE WHEN status = 'completed_late' THEN instants[25 - loaded_count] END AS completed_at,
    instants[-1] AS last_arrival_at
FROM (SELECT year FROM ledger UNION SELECT year FROM late_filings)
LEFT JOIN reporting_coverage USING (year)
LEFT JOIN arrivals USING (year)
