-- uses: function_rows
SELECT
    function_code,
    account,
    function_code || ' - ' || function_name AS standard_label,
    CASE
        WHEN function_name IS NULL THEN 'unknown_code'
        WHEN account = standard_label THEN 'standard'
        ELSE 'variant'
    END AS status,
    count(*) AS row_count,
    count(DISTINCT entity_code) AS entity_count
FROM function_rows
LEFT JOIN budget_functions USING (function_code)
GROUP BY function_code, account, function_name
UNION ALL
SELECT function_code, NULL, function_code || ' - ' || function_name, 'unused', 0, 0
FROM budget_functions
ANTI JOIN function_rows USING (function_code)
