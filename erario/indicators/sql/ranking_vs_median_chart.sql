-- uses: execution_ranking
SELECT
    *,
    replace(replace(entity, 'Prefeitura Municipal de ', ''), 'Prefeitura Municipal do ', '') AS short_name,
    contains(entity, 'Tavoraió') AS is_focus,
    if(mean_execution_pct IS NULL, NULL, rank() OVER (ORDER BY mean_execution_pct DESC NULLS LAST)) AS place,
    median(mean_execution_pct) OVER () AS median_pct,
    printf('%.1f%%', mean_execution_pct) AS bar_label
FROM execution_ranking
