-- uses: yearly_per_capita
SELECT
    entity,
    account,
    population,
    per_capita,
    replace(replace(entity, 'Prefeitura Municipal de ', ''), 'Prefeitura Municipal do ', '') AS short_name,
    coalesce(contains(entity, 'Tavoraió'), false) AS is_focus,
    max(per_capita) OVER (PARTITION BY account) AS panel_max,
    format('R$ {:,}', round_even(per_capita, 0)::BIGINT) AS bar_label
FROM yearly_per_capita
WHERE year = 2024 AND account IN ('10 - Saúde', '12 - Educação')
