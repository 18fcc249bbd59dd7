-- uses: yearly_execution_rate
SELECT entity, round(avg(execution_pct)::DECIMAL(38, 11), 1)::DOUBLE AS mean_execution_pct
FROM yearly_execution_rate
GROUP BY entity
