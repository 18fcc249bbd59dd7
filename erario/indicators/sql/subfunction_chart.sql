-- uses: health_subfunctions
SELECT account, paid::DOUBLE / 1e9 AS paid_billions FROM health_subfunctions WHERE year = 2024
