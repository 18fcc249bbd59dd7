-- uses: labelled_ledger
SELECT *, CASE WHEN sum(unpaid) OVER own > 0 THEN 100 * unpaid::DOUBLE / sum(unpaid) OVER own END AS unpaid_share_pct
FROM (
    SELECT
        year,
        function_code,
        subfunction_code,
        coalesce(sum(amount) FILTER (stage = 'Despesas Empenhadas'), 0)::DECIMAL(28, 2) AS committed,
        coalesce(sum(amount) FILTER (stage = 'Despesas Pagas'), 0)::DECIMAL(28, 2) AS paid,
        CASE WHEN committed > 0 THEN 100 * paid::DOUBLE / committed END AS execution_pct,
        (committed - paid)::DECIMAL(28, 2) AS unpaid
    FROM labelled_ledger
    WHERE account_kind = 'subfuncao' AND stage IN ('Despesas Empenhadas', 'Despesas Pagas')
    GROUP BY year, function_code, subfunction_code
)
WINDOW own AS (PARTITION BY year, function_code)
