WITH missing AS (
    SELECT m.mortgage_id FROM mortgages m
    WHERE NOT EXISTS (SELECT 1 FROM applicants a WHERE a.applicant_mortgage_id = m.mortgage_id)
)
SELECT count(*) AS mortgages_without_consumer,
       CAST(100 * count(*) AS DOUBLE) / NULLIF((SELECT count(*) FROM mortgages), 0) AS pct_of_mortgages
FROM missing
