-- uses: cell_balances
SELECT entity_code, year, function_code, violation, difference::DECIMAL(28, 2) AS difference
FROM (
    SELECT *, 'verified_over_committed' AS violation, verified - committed AS difference
    FROM cell_balances WHERE verified > committed
    UNION ALL
    SELECT *, 'paid_over_verified', paid - verified FROM cell_balances WHERE paid > verified
    UNION ALL
    SELECT *, 'carry_over_mismatch', committed - paid - carried FROM cell_balances WHERE committed - paid <> carried
)
