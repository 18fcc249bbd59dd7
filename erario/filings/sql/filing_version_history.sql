-- uses: filed_lines
SELECT
    entity_code,
    year,
    (row_number() OVER in_order)::INT AS version_no,
    filing_id,
    filed_at AS valid_from,
    lead(filed_at) OVER in_order AS valid_to,
    in_force AS is_current,
    count(*) AS line_count,
    (sum(amount) FILTER (stage = 'Despesas Pagas' AND account_kind = 'funcao'))::DECIMAL(28, 2) AS paid
FROM filed_lines
GROUP BY entity_code, year, filed_at, filing_id, in_force
WINDOW in_order AS (PARTITION BY entity_code, year ORDER BY filed_at, filing_id)
