-- uses: stg_mortgages, mart_mortgage_detail
SELECT 'stg_mortgages' AS model, mortgage_state AS value, count(*) AS occurrences
FROM stg_mortgages
WHERE mortgage_state IS NOT NULL AND mortgage_state NOT IN ('open', 'switched', 'redeemed')
GROUP BY mortgage_state
UNION ALL
SELECT 'mart_mortgage_detail', mortgage_state, count(*)
FROM mart_mortgage_detail
WHERE mortgage_state IS NOT NULL AND mortgage_state NOT IN ('open', 'switched', 'redeemed')
GROUP BY mortgage_state
