-- uses: stg_applicants
SELECT mortgage_id, consumer_id
FROM stg_applicants
WHERE mortgage_id IS NOT NULL AND consumer_id IS NOT NULL
