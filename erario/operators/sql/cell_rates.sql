-- uses: cells
SELECT entity_code, function_code, year, committed, paid, (paid * 10000)::DOUBLE / (committed * 100)::DOUBLE AS rate
FROM cells
WHERE paid IS NOT NULL AND committed > 0
