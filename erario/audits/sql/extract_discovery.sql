SELECT
    split_part(file_path, '/', 1) AS folder,
    CASE WHEN regexp_full_match(folder, '[0-9]{4}') THEN try_cast(folder AS INT) END AS year,
    count(*) FILTER (is_csv) AS csv_count,
    CASE WHEN year IS NULL THEN 'bad_folder' WHEN csv_count = 0 THEN 'no_csv' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN min(file_path) FILTER (is_csv) END AS chosen_path
FROM (
    SELECT file_path, len(string_split(file_path, '/')) = 2 AND ends_with(file_path, '.csv') AS is_csv
    FROM extract_files
    WHERE contains(file_path, '/')
)
GROUP BY folder
