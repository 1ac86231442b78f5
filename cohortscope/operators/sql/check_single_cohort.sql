-- uses: mortgage_cohorts
SELECT mortgage_id, count(DISTINCT cohort_month) AS cohort_count
FROM mortgage_cohorts
WHERE cohort_month IS NOT NULL
GROUP BY mortgage_id
HAVING count(DISTINCT cohort_month) >= 2
