SELECT
    year,
    account,
    sum(if(contains(entity, 'Tavoraió'), amount, 0))::DECIMAL(28, 2) AS focus_paid,
    sign(sum(amount))
        * (((abs(sum(amount)) * 200)::HUGEINT + count(amount)) // nullif(2 * count(amount), 0))
        / 100 AS mean_paid
FROM ledger
WHERE stage = 'Despesas Pagas' AND year BETWEEN 2020 AND 2024 AND left(account, 4) IN ('10 -', '12 -')
GROUP BY year, account
