SELECT applicant_id,
       applicant_mortgage_id AS mortgage_id,
       applicant_consumer_id AS consumer_id
FROM applicants
