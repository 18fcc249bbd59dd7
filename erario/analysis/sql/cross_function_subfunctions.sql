-- uses: labelled_ledger
WITH parts AS (
    SELECT year, function_code, subfunction_code, coalesce(sum(amount), 0) AS part_paid
    FROM labelled_ledger
    WHERE stage = 'Despesas Pagas' AND account_kind = 'subfuncao'
    GROUP BY ALL
),
wholes AS (SELECT year, sum(part_paid)::DOUBLE AS whole FROM parts GROUP BY year HAVING whole > 0)
SELECT
    year,
    subfunction_code,
    sum(part_paid)::DECIMAL(28, 2) AS paid,
    count(*) AS function_count,
    first(function_code ORDER BY part_paid DESC, function_code) AS top_function_code,
    100 * paid / any_value(whole) AS share_pct
FROM parts
LEFT JOIN wholes USING (year)
GROUP BY year, subfunction_code
