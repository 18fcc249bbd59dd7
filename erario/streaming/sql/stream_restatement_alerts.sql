-- uses: filed_lines, cells
SELECT
    filing_id,
    entity_code,
    year,
    filed_at,
    function_code,
    c.paid::DECIMAL(28, 2) AS old_paid,
    sum(amount)::DECIMAL(28, 2) AS new_paid,
    100 * (new_paid - old_paid)::DOUBLE / old_paid AS change_pct
FROM filed_lines
JOIN cells c USING (entity_code, year, function_code)
WHERE stage = 'Despesas Pagas' AND account_kind = 'funcao' AND c.paid > 0
GROUP BY filing_id, entity_code, year, filed_at, function_code, c.paid
HAVING abs(new_paid - old_paid) * 10 > old_paid
