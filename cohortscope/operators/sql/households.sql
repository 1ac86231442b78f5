WITH RECURSIVE l AS (
    SELECT DISTINCT applicant_mortgage_id AS m, applicant_consumer_id AS c
    FROM applicants WHERE applicant_mortgage_id IS NOT NULL AND applicant_consumer_id IS NOT NULL
), near AS (SELECT DISTINCT a.c, b.c AS other FROM l a JOIN l b USING (m)),
reached AS (SELECT c, other FROM near UNION SELECT r.c, n.other FROM reached r JOIN near n ON n.c = r.other),
homes AS (SELECT c, min(other) AS h, count(*) AS people FROM reached GROUP BY 1)
SELECT c AS consumer_id, h AS household_id, people AS household_consumers,
       (SELECT count(DISTINCT m) FROM reached r JOIN l ON l.c = r.other WHERE r.c = homes.c) AS household_mortgages
FROM homes
