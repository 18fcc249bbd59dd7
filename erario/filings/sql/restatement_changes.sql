-- uses: filed_lines
WITH loaded AS (
    SELECT entity_code, year, stage, account, sum(amount) AS amount
    FROM ledger SEMI JOIN filed_lines USING (entity_code, year)
    GROUP BY ALL
),
restated AS (
    SELECT entity_code, year, stage, account, sum(amount) AS amount
    FROM filed_lines SEMI JOIN ledger USING (entity_code, year)
    WHERE in_force
    GROUP BY ALL
)
SELECT
    coalesce(o.entity_code, n.entity_code) AS entity_code,
    coalesce(o.year, n.year) AS year,
    coalesce(o.stage, n.stage) AS stage,
    coalesce(o.account, n.account) AS account,
    CASE WHEN o.year IS NULL THEN 'added' WHEN n.year IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    o.amount::DECIMAL(28, 2) AS old_amount,
    n.amount::DECIMAL(28, 2) AS new_amount,
    (coalesce(n.amount, 0) - coalesce(o.amount, 0))::DECIMAL(28, 2) AS difference
FROM loaded o
FULL JOIN restated n
    ON n.entity_code = o.entity_code
    AND n.year = o.year
    AND n.stage IS NOT DISTINCT FROM o.stage
    AND n.account IS NOT DISTINCT FROM o.account
WHERE o.year IS NULL OR n.year IS NULL OR o.amount IS DISTINCT FROM n.amount
