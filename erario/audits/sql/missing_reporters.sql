SELECT
    m.entity_code,
    y.year,
    m.entity,
    m.state,
    (SELECT max(l.year) FROM ledger l WHERE l.entity_code = m.entity_code AND l.year < y.year) AS last_reported_year,
    (
        SELECT min(f.received_at) FROM late_filings f WHERE f.entity_code = m.entity_code AND f.year = y.year
    ) AS first_received_at
FROM municipalities m, (SELECT DISTINCT year FROM ledger) y
WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.entity_code = m.entity_code AND l.year = y.year)
