SELECT 'mortgage_state' AS dimension, mortgage_state AS value, count(*) AS mortgage_count
FROM mortgages WHERE mortgage_state IS NOT NULL GROUP BY mortgage_state
UNION ALL
SELECT 'mortgage_type', mortgage_type, count(*) FROM mortgages WHERE mortgage_type IS NOT NULL GROUP BY mortgage_type
UNION ALL
SELECT 'firm_alias', firm_alias, count(*) FROM mortgages WHERE firm_alias IS NOT NULL GROUP BY firm_alias
