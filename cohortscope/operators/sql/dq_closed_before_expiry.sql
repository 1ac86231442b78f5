SELECT CAST(count(CASE WHEN mortgage_closed_date < mortgage_expiry_date THEN 1 END) AS BIGINT) AS closed_before_expiry
FROM mortgages
