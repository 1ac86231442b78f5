-- uses: first_email
SELECT firm_alias AS lender, mortgage_type,
       mortgage_id IN (SELECT applicant_mortgage_id FROM applicants WHERE applicant_mortgage_id IS NOT NULL) AS has_applicant,
       count(*) AS total_mortgages, count(first_email_date) AS emailed_mortgages,
       (2000 * count(first_email_date) + count(*)) // (2 * count(*)) / 10.0 AS emailed_pct
FROM mortgages LEFT JOIN first_email USING (mortgage_id)
GROUP BY ALL
