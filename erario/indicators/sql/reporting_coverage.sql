SELECT year, count(entity) AS entity_count
FROM (SELECT DISTINCT year, entity FROM ledger)
GROUP BY year
