-- uses: stg_mortgages, first_email
SELECT m.mortgage_id, m.lender, m.mortgage_type, m.mortgage_state, m.expiry_date, m.closed_date,
       f.first_email_date, f.cohort_month
FROM stg_mortgages m
LEFT JOIN first_email f ON f.mortgage_id = m.mortgage_id
