SELECT mortgage_id,
       firm_alias AS lender,
       mortgage_type,
       mortgage_state,
       mortgage_expiry_date AS expiry_date,
       mortgage_closed_date AS closed_date,
       coalesce(mortgage_state = 'open' AND mortgage_closed_date IS NOT NULL, false) AS dq_open_with_closed_date
FROM mortgages
