-- uses: stg_applicants
SELECT mortgage_id,
       arg_min(consumer_id, applicant_id) FILTER (WHERE consumer_id IS NOT NULL) AS consumer_id
FROM stg_applicants
WHERE mortgage_id IS NOT NULL
GROUP BY mortgage_id
