-- uses: function_rows
SELECT *, if(carried_pct IS NULL, NULL, rank() OVER (PARTITION BY year ORDER BY carried_pct DESC NULLS LAST)) AS place
FROM (
    SELECT
        year,
        function_code,
        coalesce(sum(amount) FILTER (stage = 'Despesas Empenhadas'), 0)::DECIMAL(28, 2) AS committed,
        coalesce(sum(amount) FILTER (stage = 'Inscrição de Restos a Pagar Não Processados'), 0)::DECIMAL(28, 2)
            AS carried_unverified,
        coalesce(sum(amount) FILTER (stage = 'Inscrição de Restos a Pagar Processados'), 0)::DECIMAL(28, 2)
            AS carried_verified,
        CASE WHEN committed > 0
            THEN ((carried_unverified + carried_verified) * 10000)::DOUBLE / (committed * 100)::DOUBLE
        END AS carried_pct
    FROM function_rows
    GROUP BY year, function_code
)
