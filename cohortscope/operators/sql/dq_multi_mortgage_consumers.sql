SELECT CAST(count(*) AS BIGINT) AS multi_mortgage_consumers
FROM (
    SELECT applicant_consumer_id
    FROM applicants
    WHERE applicant_consumer_id IS NOT NULL AND applicant_mortgage_id IS NOT NULL
    GROUP BY applicant_consumer_id
    HAVING count(DISTINCT applicant_mortgage_id) >= 2
)
