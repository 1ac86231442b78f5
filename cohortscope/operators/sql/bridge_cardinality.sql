WITH pc AS (
    SELECT applicant_consumer_id, count(DISTINCT applicant_mortgage_id) AS n
    FROM applicants WHERE applicant_consumer_id IS NOT NULL GROUP BY applicant_consumer_id
),
cm AS (
    SELECT applicant_mortgage_id, count(DISTINCT applicant_consumer_id) AS n
    FROM applicants WHERE applicant_mortgage_id IS NOT NULL GROUP BY applicant_mortgage_id
)
SELECT 'mortgages_per_consumer' AS distribution, CAST(n AS BIGINT) AS n, count(*) AS group_count FROM pc GROUP BY n
UNION ALL
SELECT 'consumers_per_mortgage', CAST(n AS BIGINT), count(*) FROM cm GROUP BY n
