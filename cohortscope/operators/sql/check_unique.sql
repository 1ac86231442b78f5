-- uses: stg_mortgages, stg_applicants, stg_events, mart_cohort_summary, mart_mortgage_detail
SELECT 'stg_mortgages' AS model, 'mortgage_id' AS column_name, CAST(mortgage_id AS VARCHAR) AS value, count(*) AS occurrences
FROM stg_mortgages WHERE mortgage_id IS NOT NULL GROUP BY mortgage_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_applicants', 'applicant_id', CAST(applicant_id AS VARCHAR), count(*)
FROM stg_applicants WHERE applicant_id IS NOT NULL GROUP BY applicant_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_events', 'event_id', CAST(event_id AS VARCHAR), count(*)
FROM stg_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'mart_cohort_summary', 'cohort_month', strftime(cohort_month, '%Y-%m-%d'), count(*)
FROM mart_cohort_summary WHERE cohort_month IS NOT NULL GROUP BY cohort_month HAVING count(*) > 1
UNION ALL
SELECT 'mart_mortgage_detail', 'mortgage_id', CAST(mortgage_id AS VARCHAR), count(*)
FROM mart_mortgage_detail WHERE mortgage_id IS NOT NULL GROUP BY mortgage_id HAVING count(*) > 1
