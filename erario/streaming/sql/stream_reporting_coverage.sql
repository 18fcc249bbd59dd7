-- uses: year_completion_times
SELECT
    year,
    final_count AS entity_count,
    final_count - loaded_count AS late_count,
    final_count >= 25 AS is_complete,
    year IS NOT DISTINCT FROM (SELECT max(year) FROM year_completion_times WHERE final_count >= 25) AS is_reference_year
FROM year_completion_times
