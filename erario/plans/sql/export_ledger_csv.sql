-- uses: labelled_ledger
SELECT
    nullif(entity, '') AS entity,
    entity_code,
    nullif(state, '') AS state,
    population,
    nullif(stage, '') AS stage,
    nullif(account, '') AS account,
    nullif(account_id, '') AS account_id,
    amount,
    year,
    account_kind
FROM labelled_ledger
