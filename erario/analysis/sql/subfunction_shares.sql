-- uses: labelled_ledger
WITH parts AS (
    SELECT
        year,
        function_code,
        coalesce(subfunction_code, 'rest') AS subfunction_code,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid
    FROM labelled_ledger
    WHERE stage = 'Despesas Pagas'
        AND account_kind IN ('subfuncao', 'agregado_subfuncao')
        AND function_code IS NOT NULL
    GROUP BY ALL
),
wholes AS (SELECT year, function_code, sum(paid)::DOUBLE AS whole FROM parts GROUP BY ALL HAVING whole > 0)
SELECT
    parts.*,
    row_number() OVER largest_first AS place,
    100 * paid / whole AS share_pct,
    100 * sum(paid) OVER largest_first / whole AS running_pct
FROM parts
LEFT JOIN wholes USING (year, function_code)
WINDOW largest_first AS (PARTITION BY year, function_code ORDER BY paid DESC, subfunction_code)
