WITH cell_values AS (
    SELECT *, column_name NOT IN ('entity_code', 'population', 'amount') AS is_text
    FROM (SELECT year, COLUMNS(* EXCLUDE (year))::VARCHAR FROM ledger)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (entity, entity_code, state, population, stage, account, account_id, amount)
    )
)
SELECT
    year,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    CASE WHEN is_text
        THEN count(*) FILTER (regexp_matches(cell, '^[\t-\r\x{85}\pZ]|[\t-\r\x{85}\pZ]$'))
    END AS padded_count,
    CASE WHEN is_text THEN max(length(cell))::INT END AS max_length
FROM cell_values
GROUP BY year, column_name, is_text
