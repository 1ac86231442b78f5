SELECT CAST(year(mortgage_expiry_date) AS INTEGER) AS expiry_year,
       CAST(count(CASE WHEN mortgage_state = 'open' THEN 1 END) AS BIGINT) AS open,
       CAST(count(CASE WHEN mortgage_state = 'switched' THEN 1 END) AS BIGINT) AS switched,
       CAST(count(CASE WHEN mortgage_state = 'redeemed' THEN 1 END) AS BIGINT) AS redeemed,
       CAST(count(CASE WHEN mortgage_state NOT IN ('open', 'switched', 'redeemed') THEN 1 END) AS BIGINT) AS other_states
FROM mortgages
WHERE mortgage_expiry_date IS NOT NULL AND mortgage_state IS NOT NULL
GROUP BY year(mortgage_expiry_date)
