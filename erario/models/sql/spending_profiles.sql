-- Each entity's positive payments by function in the reference year.
-- uses: cells, reference_year
SELECT entity_code, function_code, paid::DOUBLE AS paid
FROM cells
SEMI JOIN reference_year USING (year)
WHERE paid > 0
