-- uses: yearly_per_capita, reference_year
SELECT * EXCLUDE (year) FROM yearly_per_capita SEMI JOIN reference_year USING (year)
