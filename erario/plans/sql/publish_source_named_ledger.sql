-- uses: export_ledger_csv
WITH measures AS (
    SELECT
        year,
        unnest(range(1, 11))::INTEGER AS column_no,
        unnest([
            'Instituição', 'Cod.IBGE', 'UF', 'População', 'Coluna',
            'Conta', 'Identificador da Conta', 'Valor', 'ano', 'tipo_conta'
        ]) AS column_name,
        unnest([
            length(entity), entity_code, length(state), population, length(stage),
            length(account), length(account_id), amount, year, length(account_kind)
        ]::DECIMAL(28, 2)[]) AS measure
    FROM export_ledger_csv
)
SELECT
    target, year, column_no, column_name,
    count(*) AS row_count, count(measure) AS value_count, sum(measure) AS control_total
FROM measures, (VALUES ('csv'), ('parquet'), ('table')) targets (target)
GROUP BY ALL
