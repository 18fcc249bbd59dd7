-- uses: focus_vs_mean
SELECT year, account, focus_paid::DOUBLE / 1e6 AS focus_millions, mean_paid / 1e6 AS mean_millions
FROM focus_vs_mean
WHERE account IN ('10 - Saúde', '12 - Educação')
