-- uses: reporting_coverage
SELECT *, entity_count = 26 AS is_full, entity_count >= 25 AS is_complete, year::VARCHAR AS year_label
FROM reporting_coverage
