-- One row: the latest year with at least 25 names, or null.
SELECT max(year) AS year
FROM (SELECT year FROM ledger GROUP BY year HAVING count(DISTINCT entity) >= 25)
