SELECT year, account, sum(amount)::DECIMAL(28, 2) AS paid
FROM ledger
WHERE stage = 'Despesas Pagas' AND regexp_matches(account, '^10\.[0-9]{3}[\t-\r\x{85}\pZ]*-')
GROUP BY year, account
