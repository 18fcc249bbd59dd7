-- Each coded line of the late filings once, and whether its filing is the one in force.
-- uses: account_labels
SELECT
    f.*,
    a.account_kind,
    a.function_code,
    rank() OVER (PARTITION BY entity_code, year ORDER BY filed_at DESC, filing_id DESC) = 1 AS in_force
FROM (SELECT DISTINCT * FROM late_filings WHERE entity_code IS NOT NULL) f
JOIN account_labels a ON a.account IS NOT DISTINCT FROM f.account
