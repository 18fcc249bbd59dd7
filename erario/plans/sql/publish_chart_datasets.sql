-- uses: coverage_status_chart, ranking_vs_median_chart, per_capita_panel_chart, focus_trend_chart, subfunction_chart
SELECT
    'coverage_status_chart' AS chart, NULL::VARCHAR AS panel, year_label AS category,
    'entity_count' AS series, entity_count::DOUBLE AS figure, is_full AS highlight
FROM coverage_status_chart
UNION ALL
SELECT 'ranking_vs_median_chart', NULL, short_name, 'mean_execution_pct', mean_execution_pct, is_focus
FROM ranking_vs_median_chart
UNION ALL
SELECT 'per_capita_panel_chart', account, short_name, 'per_capita', per_capita, is_focus FROM per_capita_panel_chart
UNION ALL
SELECT 'focus_trend_chart', account, year::VARCHAR, 'focus_millions', focus_millions, true FROM focus_trend_chart
UNION ALL
SELECT 'focus_trend_chart', account, year::VARCHAR, 'mean_millions', mean_millions, false FROM focus_trend_chart
UNION ALL
SELECT 'subfunction_chart', NULL, account, 'paid_billions', paid_billions, false FROM subfunction_chart
