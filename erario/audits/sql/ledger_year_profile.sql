SELECT year, count(*) AS row_count, count(DISTINCT entity) AS entity_count, (SELECT count(*) FROM ledger) AS total_rows
FROM ledger
GROUP BY year
