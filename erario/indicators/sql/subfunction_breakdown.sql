-- uses: health_subfunctions, reference_year
SELECT account, paid FROM health_subfunctions SEMI JOIN reference_year USING (year)
