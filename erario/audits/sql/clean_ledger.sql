-- uses: labelled_ledger
WITH stages AS (
    SELECT unnest([
        'Despesas Empenhadas', 'Despesas Liquidadas', 'Despesas Pagas',
        'Inscrição de Restos a Pagar Não Processados', 'Inscrição de Restos a Pagar Processados'
    ]) AS stage
)
SELECT
    m.entity,
    entity_code,
    m.state,
    CASE WHEN population > 0 THEN population END AS population,
    s.stage,
    stripped AS account,
    account_id,
    amount,
    year,
    account_kind
FROM (SELECT DISTINCT * FROM labelled_ledger) l
JOIN municipalities m USING (entity_code)
JOIN stages s ON lower(s.stage) = lower(regexp_replace(l.stage, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'))
WHERE amount IS NOT NULL AND account_kind <> 'outro'
